"""Small parts of large tables for the driver, chosen on the executors.

``orderBy(...).limit(n)`` sends up to ``n`` rows of every partition to the driver. Here a threshold is found
first, so only the chosen rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents, or of all if there are no more.

    The ids are chosen by their hash before any text is touched; they are few, so they go to the texts.
    """
    known = labels.select("doc_id", label).where(F.col(label).isNotNull())
    share = int(BUCKETS * min(1.0, most / max(1, known.count())))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def hashed_sample(rows: DataFrame, column: str, most: int) -> list:
    """The ``most`` values of ``column`` with the smallest hashes, in their order; all if there are no more.

    A value that repeats counts each time but is sent to the driver once.
    """
    key = F.xxhash64(column)
    share = min(1.0, 2 * most / max(1, rows.count()))  # hashes of twice as many rows, in case small ones are rare
    chosen = rows.filter(key < int(2**63 * (2 * share - 1)) if share < 1 else F.lit(True)).groupBy(key.alias("key"))
    found = []
    for _, value, times in sorted(chosen.agg(F.first(column), F.count("*")).collect(), key=lambda row: row[0]):
        found += [value] * min(times, most - len(found))
    return found


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``n``, ``most`` at most; of equally frequent ones all or none."""
    left, least = most, None
    for level, rows in sorted(counts.groupBy("n").count().collect(), reverse=True):
        left -= rows
        if left < 0:
            break
        least = level
    return counts.filter(F.lit(False) if least is None else F.col("n") >= least)
