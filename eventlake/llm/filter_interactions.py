"""How the filters of a corpus overlap, and what their order changes.

When documents pass through several filters, each filter only sees what the ones before it left.
The audit follows every order at once on the lattice of filter subsets: a state is the set of filters
already applied, an edge applies one more. Counting the orders that reach and leave each state gives
each edge its weight, so a filter's average share (its Shapley value, here times the number of orders)
and the figures of every single order are read from the same few edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 100  # a document with fewer words is too short
MIN_DISTINCT_PERCENT = 80  # a lower share of distinct words is repetitive
MAX_CAPITALS_PERCENT = 10  # a higher share of A-Z among all characters is shouting
SYMBOLS = r"[#$%&*|]"
FILTERS = "ABCDE"  # too short, repetitive, shouting, symbols, text of an earlier document
REPEATED = FILTERS.index("E")


def failed_on_text(text: Column) -> Column:
    """Bits 0 to 3: the text is too short, repetitive, shouting or holds a symbol."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    tests = [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (language) and set of failed filters: part, failed, documents, good, toxic.

    A null text counts as empty, a null language as ''. A document repeats another when one with a
    smaller doc_id has exactly its text; rows that share a doc_id don't repeat each other, and a row
    without doc_id neither repeats nor is repeated. Each row counts. A doc_id with several labels is good
    or toxic if any of them says so. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), failed_on_text(text).alias("failed")
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # of a text, at most one row per part and label goes on, however many copies it has
    merged = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
    )
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    ranked = merged.withColumn("earliest", earliest)
    leads = F.coalesce(F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.n")), F.lit(0))
    split = ranked.withColumn("original", F.col("nameless") + leads)
    both = F.array(
        F.struct(F.col("failed"), F.col("original").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(1 << REPEATED)).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
    )
    counted = split.select("part", "good", "toxic", F.inline(both))
    total = {"documents": F.lit(True), "good": F.col("good"), "toxic": F.col("toxic")}
    return counted.groupBy("part", "failed").agg(*(F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in total.items()))


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) for every edge: how many orders apply ``filter`` right after ``state``."""
    states = range(1 << filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(state, f) for state in states for f in range(filters) if not state >> f & 1]
    for state, f in edges:  # a state is complete before its edges are followed
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def filter_interactions(failures: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of ``filters`` for each part of ``failures``.

    ``failures`` holds part, failed (bit i: filter i fails), documents, good and toxic. Returns part,
    filter_order, step, kept (after the step), removed (by it), redundant (failing it, but removed before),
    unique_fails (failing only it), good_lost, toxic_lost and shapley (removed by this filter, summed over all
    orders). There is a row for every combination, also where nothing is removed; no parts give no rows.
    """
    spark = failures.sparkSession
    count = len(filters)
    edges = spark.createDataFrame(lattice_edges(count), "state int, filter int, orders long")
    steps = []
    for order in permutations(range(count)):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, state, f))
            state |= 1 << f
    walks = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")

    seen = failures.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << count) - 2)))).join(edges, "state")
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails = F.col("failed").bitwiseAND(bit) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(column: str, test: Column, name: str) -> Column:
        return F.sum(F.when(test, F.col(column)).otherwise(0)).alias(name)

    per_edge = seen.groupBy("part", "state", "filter", "orders").agg(
        total("documents", present & ~fails, "kept"),
        total("documents", present & fails, "removed"),
        total("documents", ~present & fails, "redundant"),
        total("documents", F.col("failed") == bit, "unique_fails"),
        total("good", present & fails, "good_lost"),
        total("toxic", present & fails, "toxic_lost"),
    )
    share = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return per_edge.withColumn("shapley", share).join(walks, ["state", "filter"]).select("part", "filter_order", "step", *figures)


def document_filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of five usual text filters over the whole documents table, per language."""
    failures = count_failures(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return filter_interactions(failures, FILTERS)
