"""Removal of long passages that occur more than once in a corpus.

A passage recurs if ``WINDOW`` consecutive words of it start anywhere else. Three passes find them:

1. Every window has one anchor, the least fingerprint among its 8-word phrases. Equal windows have
   equal anchors, so only windows whose anchor recurs can recur themselves. Neighbours mostly share
   an anchor and form a run. Where the whole stretch of a run recurs, so do all its windows.
2. Runs with the same anchor but other words around it may still share some windows. One run of each
   such stretch has its windows counted. All that recur are joined into passages.
3. The passages are compiled into Aho-Corasick automata, one for each shard of documents, which
   holds just what the shard's documents can contain. Streaming the documents through their
   automaton locates every occurrence, and all words of an occurrence go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import discard, stored
from eventlake.llm.windows import Words, sliding_min
from eventlake.sources.tables import read_table

WINDOW, PHRASE = 35, 8
#: Any 35 words of a passage hold one whole block of 18 words that starts at a multiple of 18.
BLOCK = 18
#: Bytes of text in a shard of documents, about.
SHARD_BYTES = 4_000_000


def anchors(words: Words) -> np.ndarray:
    """The anchor of every window."""
    phrases = words.windows(PHRASE)
    size = WINDOW - PHRASE + 1
    return (sliding_min(phrases, size) if len(phrases) >= size else phrases[:0]).view(np.int64)


def repeated_places(windows: np.ndarray) -> np.ndarray:
    """Where windows stand that came before in the same text."""
    in_order = np.sort(windows)
    if not (in_order[1:] == in_order[:-1]).any():  # nearly always, and much faster than what follows
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(windows, kind="stable")
    return order[1:][windows[order[1:]] == windows[order[:-1]]]


def _columns(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """One batch of the integer columns that were found text by text."""
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in (zip(*rows) if rows else [()] * len(names))], names)


def _anchor_runs(batches):
    """Each run of windows with the same anchor.

    Returns the anchor, a fingerprint of the run's whole stretch of words, the text's key, where the run
    starts, its number of windows and whether one of them may repeat within the run (0 or 1).
    """
    for batch in batches:
        rows = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            words = Words(text.as_py())
            found = anchors(words)
            starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            ends = np.append(starts[1:], len(found))[: len(starts)]
            inner = np.zeros(len(starts), np.int64)
            inner[np.searchsorted(starts, repeated_places(words.windows(WINDOW)), side="right") - 1] = 1
            stretches = words.stretches(starts, ends + WINDOW - 2).view(np.int64)
            rows.append((found[starts], stretches, np.full(len(starts), key), starts, ends - starts, inner))
        yield _columns(rows, ["anchor", "stretch", "key", "start", "n", "inner"])


def _windows_of_runs(batches):
    """Every window of the listed runs (start, n, times) of each text."""
    for batch in batches:
        rows = []
        for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "counted"))):
            windows = Words(text).windows(WINDOW).view(np.int64)
            for run in runs:
                place = np.arange(run["start"], run["start"] + run["n"])
                rows.append((windows[place], np.full(len(place), key), place, np.full(len(place), run["times"])))
        yield _columns(rows, ["window", "key", "start", "times"])


class PassageAutomaton:
    """Finds every stretch of at least ``WINDOW`` words that a text shares with given passages."""

    def __init__(self, passages: list[list[bytes]]):
        self.passages = passages
        blocks: dict[bytes, list[tuple[int, int]]] = {}
        for number, words in enumerate(passages):
            for start in range(0, len(words) - BLOCK + 1, BLOCK):
                blocks.setdefault(b" ".join(words[start : start + BLOCK]), []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(f" {block.decode('latin-1')} ", places)
        self.automaton.make_automaton()

    def covered(self, text: Words) -> np.ndarray:
        """Which words of ``text`` lie in such a stretch."""
        marks = np.zeros(len(text) + 1, dtype=np.int64)
        if len(self.automaton):
            words, reached = text.data.split(b" "), {}
            # with a blank before and after, the block's last letter is one before the match's end
            for end, places in self.automaton.iter(f" {text.data.decode('latin-1')} "):
                last = int(np.searchsorted(text.ends, end - 1))
                for number, start in places:
                    shift = last - BLOCK + 1 - start
                    if reached.get((number, shift), -1) > last:
                        continue  # the stretch found before includes this block
                    passage, left, right = self.passages[number], last - BLOCK + 1, last + 1
                    while left > 0 and left > shift and words[left - 1] == passage[left - 1 - shift]:
                        left -= 1
                    while right < len(words) and right - shift < len(passage) and words[right] == passage[right - shift]:
                        right += 1
                    reached[number, shift] = right
                    if right - left >= WINDOW:
                        marks[left] += 1
                        marks[right] -= 1
        return np.cumsum(marks[:-1]) > 0


def _passages(texts: list[Words], recurring) -> Iterator[list[bytes]]:
    """Passages that hold every recurring window of a shard once: later texts add what earlier ones lack."""
    places = [np.unique(np.concatenate([np.zeros(0, np.int64), *(np.arange(r["start"], r["start"] + r["n"]) for r in (runs if runs is not None else []))])) for runs in recurring]
    windows = [text.windows(WINDOW)[p] if len(p) else np.zeros(0, np.uint64) for text, p in zip(texts, places)]
    first = np.zeros(sum(map(len, windows)), dtype=bool)
    first[np.unique(np.concatenate(windows), return_index=True)[1]] = True
    for text, p, new in zip(texts, places, np.split(first, np.cumsum([len(w) for w in windows])[:-1])):
        if new.any():
            words, p = text.data.split(b" "), p[new]
            for run in np.split(p, np.flatnonzero(np.diff(p) > 1) + 1):
                yield words[run[0] : run[-1] + WINDOW]


def _remove(rows: pd.DataFrame) -> Iterator[tuple]:
    """Stream one shard's documents through the automaton of its passages."""
    texts = [Words(t) for t in rows["text"]]
    automaton = PassageAutomaton(list(_passages(texts, rows["recurring"])))
    for text in texts:
        gone = automaton.covered(text)
        kept = b" ".join(w for w, x in zip(text.data.split(b" "), gone) if not x) if gone.any() else text.data
        yield len(text), int(gone.sum()), kept.decode()


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word of ``docs`` that is part of a recurring window of ``WINDOW`` words.

    Returns id, ``n_words``, ``n_removed`` and ``kept_text`` (the other words, joined by one space) for
    every row. Words are runs of anything but ASCII white space; NULL texts have none. Windows are
    judged on the input: of a repeated passage no copy stays. Repeated rows recur in each other.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), key.alias("key"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = stored(texts.select("key", "text").mapInArrow(_anchor_runs, "anchor long, stretch long, key long, start long, n long, inner long"), "runs")
    stretches = stored(
        runs.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), F.max("inner").alias("inner"), F.min(F.struct("key", "start")).alias("first")),
        "stretches",
    )
    shared = stretches.groupBy("anchor").agg((F.count("*") + F.max("inner") > 1).alias("mixed"), F.sum("times").alias("runs")).filter("mixed OR runs > 1")
    # runs whose anchor recurs; of those that may share just some windows, one of each stretch is counted
    listed = stored(
        runs.join(stretches.join(shared, "anchor").select("anchor", "stretch", "times", "first", "mixed"), ["anchor", "stretch"])
        .select("stretch", "key", "start", "n", "times", (F.col("mixed") & (F.col("first") == F.struct("key", "start"))).alias("counted")),
        "listed-runs",
    )
    discard(runs, stretches)
    counted = F.collect_set(F.when(F.col("counted"), F.struct("start", "n", "times"))).alias("counted")
    # texts without a recurring anchor are finished; the others are kept at hand for the next passes
    marked = stored(texts.join(listed.groupBy("key").agg(counted), "key", "left"), "marked")
    open_texts = marked.filter("counted IS NOT NULL")
    size = open_texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(max(1, size // SHARD_BYTES))).alias("shard")
    windows = stored(
        open_texts.filter("size(counted) > 0").select("key", "text", "counted").mapInArrow(_windows_of_runs, "window long, key long, start long, times long"),
        "windows",
    )
    confirmed = windows.groupBy("window").agg(F.sum("times").alias("n")).filter("n > 1").select("window")
    # one example of each recurring stretch or window in each shard is enough for its automaton
    whole = listed.filter("times > 1").groupBy("stretch", shard).agg(F.min(F.struct("key", "start", "n")).alias("run"))
    single = windows.filter("times = 1").join(confirmed, "window").groupBy("window", shard).agg(F.min(F.struct("key", "start", F.lit(1).cast("long").alias("n"))).alias("run"))
    examples = stored(whole.select("run").unionByName(single.select("run")).groupBy("run.key").agg(F.collect_set(F.struct("run.start", "run.n")).alias("recurring")), "examples")
    discard(listed, windows)

    def remove(frame: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(_remove(frame), columns=["n_words", "n_removed", "kept_text"])
        return pd.concat([frame[["id"]].reset_index(drop=True), found], axis=1)

    def count(batches):
        for batch in batches:
            words = [Words(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(w) for w in words], pa.int64()), pa.array([0] * len(words), pa.int64()), pa.array([w.data.decode() for w in words], pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    result = f"id {kind}, n_words long, n_removed long, kept_text string"
    finished = marked.filter("counted IS NULL").select("id", "text").mapInArrow(count, result)
    searched = open_texts.join(examples, "key", "left").select("id", shard, "text", "recurring").groupBy("shard").applyInPandas(remove, result)
    return finished.unionByName(searched).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, how many of them recur elsewhere, and a digest of the rest."""
    return remove_repeated(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
