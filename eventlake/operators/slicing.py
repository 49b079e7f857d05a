"""Selecting rows by time and by key."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.time import event_time


def time_slice(
    df: DataFrame,
    column: str,
    start: str,
    end: str,
    partition_columns: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Keep rows with ``start <= column < end``, compared as wall-clock times.

    Text columns are parsed with :func:`event_time`, so a noon bound cuts the day at noon in
    any accepted layout; NULL or unparseable times are never selected. When the data is
    partitioned by calendar text (``year, month, day``), naming those columns adds a coarse
    day filter that Spark applies to the directory listing before reading any file. That needs the columns as
    stored; ``read_zone`` computes empty parts anew, which hides them from the listing.
    """
    field = df.schema[column].dataType
    value = F.col(column)
    if isinstance(field, T.StringType):
        value = event_time(value)
    elif isinstance(field, T.DateType):
        value = value.cast("timestamp_ntz")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    if isinstance(field, T.TimestampType):
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    out = df.where((value >= lo) & (value < hi))
    if partition_columns is not None:
        y, m, d = (F.col(c) for c in partition_columns)
        day = F.concat_ws("-", y, m, d)
        out = out.where((day >= F.lit(start[:10])) & (day <= F.lit(end[:10])))
    return out


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct combinations of ``keys`` with their row counts (NULL is a value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def key_predicate(values: dict[str, object]) -> Column:
    """NULL-safe conjunction ``k1 <=> v1 AND k2 <=> v2 ...`` built from Column objects."""
    predicate = F.lit(True)
    for name, value in values.items():
        predicate = predicate & F.col(name).eqNullSafe(F.lit(value))
    return predicate


def split_by_key(df: DataFrame, keys: list[str]) -> Iterator[tuple[DataFrame, dict[str, object]]]:
    """Yield ``(rows, key values)`` for every key combination present in ``df``.

    The distinct keys are read one partition at a time, so any number of them can be split. Each
    key is a job of its own: for very many keys, write with ``partitionBy`` instead.
    """
    for row in distinct_keys(df, keys).select(*keys).toLocalIterator():
        values = row.asDict()
        yield df.where(key_predicate(values)), values
