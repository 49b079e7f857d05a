"""Which sources of a corpus differ in wording, and by which terms.

Each language keeps the terms of at least three documents. A group (one source in one language) gives
each of them a smoothed share in billionths, and two groups differ by the sum of (p - q)^2 / q over all
terms. The share depends only on how often the group has the term, its count level. So terms become rows of
indicator columns, one per (group, level), and the product of that matrix with its own transpose says for
every two groups how many terms lie on which two levels. Each such cell is priced once, whatever the number
of terms in it. All figures are exact integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.components import stored
from eventlake.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # runs of A-Z, a-z and all that is not ASCII
MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
HELD_COUNTS = 500_000  # counts that a task gathers before it hands them on
MAX_COLUMNS = 2048  # indicator columns of one matrix block

COUNTS = "lang string, source string, term string, count long, documents long"
PRICES = "lang string, source string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term; a null term stands for the group itself."""
    schema = pa.schema([(n, pa.string()) for n in ("lang", "source", "term")] + [("count", pa.int64()), ("documents", pa.int64())])
    occurrences: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = [None, *counts]
            having = documents[lang, source]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *counts.values()], [0, *(having[t] for t in counts)]]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        texts = pc.ascii_lower(batch["text"])
        for text, lang, source in zip(texts, batch["lang"].to_pylist(), batch["source"].to_pylist()):
            terms = TERM.findall(text.as_py())
            counts = occurrences.setdefault((lang, source), Counter())
            before = len(counts)
            counts.update(terms)
            documents.setdefault((lang, source), Counter()).update(set(terms))
            held += len(counts) - before
            if held > HELD_COUNTS:
                yield from handed_on()
                held = 0
    yield from handed_on()


def kept_terms(documents: DataFrame) -> DataFrame:
    """Per language and kept term, how often each source that has it uses it.

    Each language also has one row with a null term that lists all its sources, with counts of 0.
    """
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source"))).mapInArrow(_count_terms, COUNTS)
    # one shuffle serves both groupings, since all rows of a term come together
    together = rows.repartition("lang", "term")
    per_group = together.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    per_term = per_group.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "count")).alias("counts"), F.sum("documents").alias("documents"), F.sum("count").alias("total")
    )
    return per_term.filter((F.col("documents") >= MIN_DOCUMENTS) | F.col("term").isNull()).drop("documents")


class _Language:
    """Sources of one language with their numbers of kept terms, and what their pairs add up to."""

    def __init__(self, terms: int, sizes: dict[str, int]):
        self.terms = terms
        self.sources = sorted(sizes)
        self.sizes = [sizes[s] for s in self.sources]
        self.values = np.zeros((len(sizes), len(sizes)), np.int64)

    def shares(self, levels: np.ndarray, source: int) -> list[int]:
        return [1 + SCALE * (count + 1) // (self.sizes[source] + self.terms) for count in levels.tolist()]

    def add(self, counts: np.ndarray) -> None:
        """Add a block of terms (rows) with their counts in each source (columns)."""
        levels = [np.unique(column, return_inverse=True) for column in counts.T]
        widths = np.array([len(found) for found, _ in levels])
        if widths.sum() > MAX_COLUMNS and len(counts) > 1:
            half = len(counts) // 2
            self.add(counts[:half])
            self.add(counts[half:])
            return
        starts = np.concatenate([[0], np.cumsum(widths)[:-1]])
        indicators = np.zeros((len(counts), widths.sum()), np.float32)  # exact: a cell counts far fewer than 2^24 terms
        for start, (_, place) in zip(starts, levels):
            indicators[np.arange(len(counts)), start + place] = 1
        share = np.array([p for source, (found, _) in enumerate(levels) for p in self.shares(found, source)], np.int64)
        for source, (start, width) in enumerate(zip(starts, widths)):
            own = slice(start, start + width)
            terms = (indicators[:, own].T @ indicators).astype(np.int64)
            prices = (share[own, None] - share) ** 2 // share
            self.values[source] += np.add.reduceat((terms * prices).sum(axis=0), starts)


def _price_pairs(totals: dict[str, tuple[int, dict[str, int]]]):
    """A function over kept terms, ordered by language, that gives each pair's value over a task's terms."""

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(lang: str, language: _Language) -> pa.RecordBatch:
            one, other = np.nonzero(~np.eye(len(language.sources), dtype=bool))
            names = pa.array(language.sources, pa.string())
            columns = [pa.array([lang] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(language.values[one, other])]
            return pa.record_batch(columns, names=["lang", "source", "item", "value"])

        name, language = None, None
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for rows in np.split(np.arange(len(langs)), np.nonzero(langs[1:] != langs[:-1])[0] + 1):
                if len(rows) == 0:
                    continue
                if language is None or langs[rows[0]] != name:
                    if language is not None:
                        yield result(name, language)
                    name = langs[rows[0]]
                    language = _Language(*totals[name])
                part = batch.slice(rows[0], len(rows))
                part = part.filter(pc.is_valid(part["term"]))
                if part.num_rows:
                    lists = part["counts"]
                    entries = lists.flatten()
                    column = pc.index_in(entries.field("source"), value_set=pa.array(language.sources, pa.string())).to_numpy()
                    counts = np.zeros((part.num_rows, len(language.sources)), np.int64)
                    counts[pc.list_parent_indices(lists).to_numpy(), column] = entries.field("count").to_numpy()
                    language.add(counts)
        if language is not None:
            yield result(name, language)

    return price


def _share(count: str, size: str) -> Column:
    return F.expr(f"1 + {SCALE}BD * ({count} + 1) div ({size} + terms)")


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """How much each source differs from the others of its language, and its most typical terms.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is another source of the language and the
    value its distance, in part ``term`` a term that the source uses more than its language does, to rank
    200. Null texts, languages and sources count as ''. Repeated rows count each time. A source without terms has
    pairs but no terms, a language with one source no pairs, an empty table no rows. Other columns are ignored.

    The totals of each source pass through the driver and a task holds one value per pair of sources of a language: the
    result holds as much.
    """
    spark = documents.sparkSession
    terms = stored(kept_terms(documents), "kept-terms")
    groups = terms.select("lang", "term", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("size"))
    languages = {r.lang: r.terms for r in terms.groupBy("lang").agg(F.count("term").alias("terms")).collect()}
    totals: dict[str, tuple[int, dict[str, int]]] = {lang: (count, {}) for lang, count in languages.items()}
    for lang, source, size in groups.collect():
        totals[lang][1][source] = size

    # terms of like frequency share their levels, which keeps the blocks narrow
    alike = terms.select("lang", "term", "counts", "total").sortWithinPartitions("lang", "total")
    pairs = alike.mapInArrow(_price_pairs(totals), PRICES).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    sizes = [(lang, source, size, sum(of.values()), count) for lang, (count, of) in totals.items() for source, size in of.items()]
    known = F.broadcast(spark.createDataFrame(sizes, "lang string, source string, size long, lang_size long, terms long"))
    used = terms.filter("term IS NOT NULL").select("lang", F.col("term").alias("item"), "total", F.inline("counts")).join(known, ["lang", "source"])
    priced = used.withColumns({"p": _share("count", "size"), "q": _share("total", "lang_size")}).filter("p > q")
    typical = priced.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(typical, "term").filter(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit over the whole documents table."""
    return source_divergence(read_table(spark, source_dir, "documents"))
