"""As-of join: for each left row, the latest right row of the same key not later than it.

Spark has no as-of join, and the direct form, a window over each key sorted by time, puts a
hot key (one product in a third of all rows) into a single task. Here time is cut into
buckets and the work split in two, so that no task holds more than one key's bucket of rows:

1. Inside a bucket, left and right rows of one ``(key, bucket)`` are sorted together and each
   left row takes the last right row before it (right rows first at equal times).
2. For left rows with no earlier right row in their own bucket, the answer is the last right
   row of an earlier bucket. Right rows are first reduced to the last row per
   ``(key, bucket)`` (a map-side combined aggregate); a window per key then runs over one row
   per bucket, never over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.time import floor_div, ntz_micros
from eventlake.operators.dedup import arg_max

_DAY_MICROS = 86_400_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    right_tiebreak: str,
    right_values: list[str],
    bucket_micros: int = _DAY_MICROS,
) -> DataFrame:
    """Add ``right_values`` (and the matched ``right_time``) of the as-of match to each left row.

    Among right rows at the same time the one with the greatest ``right_tiebreak`` wins.
    Left rows without a match, or with a NULL key or time, get NULLs.
    """
    left_cols = left.columns
    carried = [right_time, *right_values]

    def bucket(c: Column) -> Column:
        return floor_div(ntz_micros(c), bucket_micros)

    lrows = left.select(
        F.col(left_key).alias("_k"),
        F.col(left_time).alias("_t"),
        bucket(F.col(left_time)).alias("_b"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("string").alias("_tb"),
        F.struct(*left_cols).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*carried)).schema[0].dataType).alias("_r"),
    )
    rrows = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"),
        F.col(right_time).alias("_t"),
        bucket(F.col(right_time)).alias("_b"),
        F.lit(0).alias("_side"),
        F.col(right_tiebreak).cast("string").alias("_tb"),
        F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
        F.struct(*carried).alias("_r"),
    )

    # 1. latest right row in the same (key, bucket), at or before the left row's time
    within = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_tb").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        lrows.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .unionByName(rrows)
        .withColumn("_same", F.last("_r", ignorenulls=True).over(within))
        .where(F.col("_side") == 1)
        .select("_k", "_b", "_l", "_same")
    )

    # 2. last right row of an earlier bucket, for every (key, bucket) holding left rows
    per_bucket = rrows.groupBy("_k", "_b").agg(
        arg_max([F.col("_t"), F.col("_tb")], {"r": F.col("_r")}).getField("r").alias("_r")
    ).withColumn("_marker", F.lit(0))
    markers = matched.select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(None).cast(rrows.schema["_r"].dataType).alias("_r"), F.lit(1).alias("_marker")
    )
    earlier = Window.partitionBy("_k").orderBy(F.col("_b"), F.col("_marker").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = (
        per_bucket.unionByName(markers)
        .withColumn("_prev", F.last("_r", ignorenulls=True).over(earlier))
        .where(F.col("_marker") == 1)
        .select("_k", "_b", "_prev")
    )

    joined = matched.join(carry, ["_k", "_b"], "left").select(
        "_l", F.coalesce("_same", "_prev").alias("_m")
    )
    unmatched = left.where(F.col(left_key).isNull() | F.col(left_time).isNull()).select(
        F.struct(*left_cols).alias("_l"), F.lit(None).cast(rrows.schema["_r"].dataType).alias("_m")
    )
    return joined.unionByName(unmatched).select("_l.*", *[F.col(f"_m.{c}").alias(c) for c in carried])
