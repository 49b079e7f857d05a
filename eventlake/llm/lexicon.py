"""A minimal acyclic automaton that maps words (bytes) to their token ids.

Words with the same endings share states. Every edge carries how many words sort before the
ones it leads to, so following a word also yields its number, which finds its ids in one array.
The automaton is a single file of plain arrays that processes open memory-mapped.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]], path: str) -> None:
    """Write the automaton of ``entries`` (word to ids) to ``path`` (an ``.npy`` file)."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    below: list[int] = []  # words accepted from a state on

    def settle(final: bool, edges: list) -> int:
        key = (final, tuple(edges))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            below.append(final + sum(below[target] for _, target in edges))
        return register[key]

    open_states: list[list] = [[False, []]]  # of the last word's prefixes: final, edges
    last = b""
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        for depth in range(len(last), shared, -1):
            state = settle(*open_states.pop())
            open_states[-1][1].append((last[depth - 1], state))
        open_states += [[False, []] for _ in word[shared:]]
        if word:
            open_states[-1][0] = True
        last = word
    root = settle(*open_states[0])

    edges = []
    for number, (final, out) in enumerate(states):
        before = int(final)
        for byte, target in out:
            edges.append((number << 8 | byte, target, before))
            before += below[target]
    table = np.array(edges, dtype=np.int64).reshape(-1, 3)
    ids = [entries[w] for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    final = np.array([f for f, _ in states], dtype=np.int64)
    parts = [table[:, 0], table[:, 1], table[:, 2], final, starts, np.array([i for x in ids for i in x], dtype=np.int64)]
    header = np.array([root, *map(len, parts)], dtype=np.int64)
    np.save(path, np.concatenate([header, *parts]))


class Lexicon:
    """Looks up many words at once in a compiled automaton."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        self.root = int(data[0])
        bounds = np.cumsum([7, *data[1:7]])
        self.keys, self.targets, self.before, self.final, self.starts, self.ids = (
            np.asarray(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])
        )
        self.packed = self.ids.astype("<u4").tobytes()

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in sorted order, -1 for words that the lexicon lacks."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        found = np.full(len(words), -1, dtype=np.int64)
        if not len(self.keys):
            return found
        letters, first = np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum(lengths) - lengths
        live = np.flatnonzero(lengths)
        state, number, depth = np.full(len(live), self.root), np.zeros(len(live), dtype=np.int64), 0
        while len(live):
            key = state << 8 | letters[first[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            live, edge = live[on], edge[on]
            state, number, depth = self.targets[edge], number[on] + self.before[edge], depth + 1
            ended = lengths[live] == depth
            accepted = ended & (self.final[state] == 1)
            found[live[accepted]] = number[accepted]
            live, state, number = live[~ended], state[~ended], number[~ended]
        return found

    def outputs(self, numbers: np.ndarray) -> list[bytes]:
        """The ids of the words with these numbers, as little-endian unsigned 32-bit integers."""
        raw = self.packed
        return [raw[a:b] for a, b in zip((self.starts[numbers] * 4).tolist(), (self.starts[numbers + 1] * 4).tolist())]
