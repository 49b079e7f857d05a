"""Byte-level BPE encoding and decoding of a corpus with a published vocabulary.

Frequent words of the corpus are encoded once and compiled into an automaton (``lexicon``) that
every worker maps into memory. All other words are merged exactly, many at a time.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.lexicon import Lexicon, compile_lexicon
from eventlake.sources.tables import read_table

#: White space by the Unicode property, spelled out since libraries differ on control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The published split pattern of the vocabulary.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
LONG_SPACE = re.compile(rf"[{SPACE}]{{3}}")
CACHED_PIECES = 400_000
_encoders: dict[str, "Encoder"] = {}


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Vocabulary and merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in vocab.items():
            if token not in self.special:
                self.bytes_of[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()
        self.of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, by applying the merges in their order to all words at once.

        Returns the ids one after another, and where those of each word begin and end.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ids = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_owner, none = [], [], len(self.merged)
        while len(ids):
            rank = np.full(len(ids), none, dtype=np.int64)
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, key), none - 1)
            known = (self.pair_keys[at] == key) & (owner[:-1] == owner[1:])
            rank[:-1][known] = self.pair_ranks[at[known]]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            final = best == none
            hit = (rank == best) & ~final
            # of overlapping equal pairs, as in "aaa", every second one counts from the left
            where = np.flatnonzero(hit)
            run = np.flatnonzero(np.diff(where, prepend=-2) != 1)
            nth = np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))
            where = where[nth % 2 == 0]
            done_ids.append(ids[final])
            done_owner.append(owner[final])
            ids[where] = self.merged[rank[where]]
            stays = ~final
            stays[where + 1] = False
            ids, owner = ids[stays], owner[stays]
        owners = np.concatenate([*done_owner, np.zeros(0, dtype=np.int64)])
        order = np.argsort(owners, kind="stable")
        flat = np.concatenate([*done_ids, np.zeros(0, dtype=np.int64)])[order]
        return flat, np.searchsorted(owners[order], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts with a lexicon for frequent words and exact merges for all others."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon | None = None):
        self.pairs, self.lexicon = pairs, lexicon
        self.split_special = re.compile("(" + "|".join(map(re.escape, pairs.special)) + ")")
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded alike wherever they stand: cut before single blanks."""
        if not text:
            return []
        if LONG_SPACE.search(text):
            return WORDS.findall(text)
        head, *rest = text.split(" ")
        return [head, *(" " + x for x in rest)]

    def learn(self, pieces: set[str]) -> None:
        # a blank and letters only are one word
        words = {p: [p] if p[1:].isalpha() and p[0] == " " else WORDS.findall(p) for p in pieces if p not in self.known}
        ids = self.ids_of(list({w for ws in words.values() for w in ws}))
        self.known.update((p, ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws])) for p, ws in words.items())

    def ids_of(self, words: list[str]) -> dict[str, bytes]:
        raw = [w.encode() for w in words]
        out, unseen = {}, range(len(words))
        if self.lexicon:
            number = self.lexicon.find(raw)
            seen = np.flatnonzero(number >= 0)
            out = {words[i]: x for i, x in zip(seen.tolist(), self.lexicon.outputs(number[seen]))}
            unseen = np.flatnonzero(number < 0).tolist()
        flat, bounds = self.pairs.merge([raw[i] for i in unseen])
        merged, cuts = flat.astype("<u4").tobytes(), (bounds * 4).tolist()
        out.update((words[i], merged[a:b]) for i, a, b in zip(unseen, cuts, cuts[1:]))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        parts = []
        for text in texts:
            marked = self.split_special.split(text) if any(t in text for t in self.pairs.special) else [text]
            parts.append([x for i, part in enumerate(marked) for x in ([part] if i % 2 else self.pieces(part))])
        self.known.update((t, int(i).to_bytes(4, "little")) for t, i in self.pairs.special.items())
        self.learn({x for p in parts for x in p})
        known = self.known
        return [b"".join([known[x] for x in p]) for p in parts]

    def decode(self, ids: bytes) -> str:
        table = self.pairs.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


def _in_slices(batch: pa.RecordBatch, column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most ``most`` bytes together, or a single row."""
    sizes = np.array([len(x.as_py() or "") for x in batch.column(column)]) if batch.nbytes > most else np.zeros(batch.num_rows)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def frequent_words(docs: DataFrame, most: int, text_col: str = "text") -> list[str]:
    """The ``most`` most frequent words of all texts, split as for encoding."""

    def count(batches):
        for batch in batches:
            for part in _in_slices(batch, "text"):
                pieces = Counter(p for t in part.column("text").to_pylist() if t for p in t.split(" "))
                found: Counter = Counter()
                for piece, n in pieces.items():
                    if n > 1:  # single ones are no help in finding frequent words
                        for word in WORDS.findall(" " + piece):
                            found[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.collect()]


def encode_documents(docs: DataFrame, vocabulary: str, lexicon_words: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text with the tokenizer file ``vocabulary``.

    Returns id, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``. Special tokens
    written out in a text become their ids. NULL texts count as empty and have no ids.
    ``lexicon_words`` bounds the automaton and changes only speed.
    """
    sc, pairs = docs.sparkSession.sparkContext, BytePairs(vocabulary)
    words = [w.encode() for w in frequent_words(docs, lexicon_words, text_col)]
    folder = tempfile.mkdtemp(prefix="lexicon-")
    name = f"{os.path.basename(folder)}.npy"
    ids, bounds = pairs.merge(words)
    compile_lexicon({w: ids[a:b].tolist() for w, a, b in zip(words, bounds, bounds[1:])}, os.path.join(folder, name))
    sc.addFile(os.path.join(folder, name))
    shared = sc.broadcast(pairs)

    def encode(batches):
        if name not in _encoders:  # a worker process runs many tasks
            _encoders.clear()
            _encoders[name] = Encoder(shared.value, Lexicon(SparkFiles.get(name)))
        encoder = _encoders[name]
        for batch in batches:
            for part in _in_slices(batch, "text"):
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                decoded = [encoder.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(encode, f"id {chosen.schema['id'].dataType.simpleString()}, ids binary, decoded string").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_documents(read_table(spark, source_dir, "documents"), vocabulary)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
