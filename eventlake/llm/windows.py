"""Fingerprints of runs of consecutive words, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    return np.cumprod(np.full(size, _BASE, np.uint64)), np.cumprod(np.full(size, inverse, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_sums(letters: np.ndarray) -> np.ndarray:
    power, _ = _powers(1 << max(18, len(letters).bit_length()))
    return np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[letters] * power[: len(letters)])])


def fingerprints(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit fingerprint of each stretch of ``letters`` (bytes) from a start to an end."""
    sums = running_sums(letters) if sums is None else sums
    _, inverse = _powers(1 << max(18, len(letters).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of a text: maximal runs of bytes other than ASCII white space."""

    def __init__(self, text: str | None, lower: bool = False):
        data = (text or "").encode()
        self.data = b" ".join((data.lower() if lower else data).split())  # changes A-Z only
        letters = np.frombuffer(self.data, dtype=np.uint8)
        blanks = np.flatnonzero(letters == 32)
        self.starts = np.concatenate([[0], blanks + 1]) if len(letters) else np.zeros(0, dtype=np.int64)
        self.ends = np.concatenate([blanks, [len(letters)]]) if len(letters) else np.zeros(0, dtype=np.int64)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> np.ndarray:
        """A 64-bit fingerprint of every ``size`` consecutive words, in order."""
        firsts = np.arange(max(0, len(self) - size + 1))
        return self.stretches(firsts, firsts + size - 1)

    def stretches(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """A 64-bit fingerprint of the words from each first to each last one, both included."""
        if not len(firsts):
            return np.zeros(0, dtype=np.uint64)
        letters = np.frombuffer(self.data, dtype=np.uint8)
        if self._sums is None:
            self._sums = running_sums(letters)
        return fingerprints(letters, self.starts[firsts], self.ends[lasts], self._sums)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
