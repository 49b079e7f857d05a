"""Partition keys and dataset names.

Two naming rules live here:

* Calendar partitions are zero-padded text (``month=03``), so that a rewrite never produces
  ``month=3`` next to ``month=03`` and readers keep the padding when given a schema.
* A dataset published per key combination is named by its key values joined with ``.``, each
  value percent-encoded so that names are unique, path-safe and reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# characters kept as they are in dataset names; everything else becomes %XX per UTF-8 byte
_NAME_SAFE = "^[A-Za-z0-9_-]$"
NULL_NAME = "%null"
EMPTY_NAME = "%empty"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def percent_encode(value: Column) -> Column:
    """Percent-encode every character outside ``A-Z a-z 0-9 _ -`` as ``%XX`` (UTF-8, upper hex).

    NULL becomes ``%null`` and the empty string ``%empty``; neither can come from encoding.
    """
    text = value.cast("string")
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    encoded = F.transform(
        characters,
        lambda c: F.when(c.rlike(_NAME_SAFE), c).otherwise(
            F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")
        ),
    )
    return (
        F.when(text.isNull(), F.lit(NULL_NAME))
        .when(text == "", F.lit(EMPTY_NAME))
        .otherwise(F.array_join(encoded, ""))
    )


def shard_name(*keys: Column | str) -> Column:
    """Dataset name for one key combination: encoded values joined with ``.``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(".", *[percent_encode(c) for c in cols])


def shard_name_text(*values: object) -> str:
    """Dataset name built on the driver, by the same rule as :func:`shard_name`."""

    def encode(value: object) -> str:
        if value is None:
            return NULL_NAME
        text = str(value)
        if text == "":
            return EMPTY_NAME
        return "".join(
            c if (c.isascii() and (c.isalnum() or c in "_-")) else "".join(f"%{b:02X}" for b in c.encode("utf-8"))
            for c in text
        )

    return ".".join(encode(v) for v in values)


def padded(value: Column) -> Column:
    """Integral partition value as text at least two characters wide; NULL stays NULL."""
    return F.when(value.isNotNull(), F.format_string("%02d", value))


def pad_partition_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn integral partition columns into zero-padded text, in place; others are left alone."""
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {
        c: padded(F.col(c)) for c in columns if isinstance(types.get(c), _INTEGRAL)
    }
    return df.withColumns(changes) if changes else df


def date_parts(
    df: DataFrame,
    column: str,
    year: bool = True,
    month: bool = True,
    day: bool = True,
    hour: bool = False,
) -> DataFrame:
    """Add calendar parts of ``column`` as text columns, replacing existing ones.

    Text is cut by position (characters 1-4, 6-7, 9-10, 12-13), so any layout starting with
    ``yyyy-MM-dd`` works without parsing, and a short text gives short or empty parts.
    Date and timestamp columns are formatted instead.
    """
    source = F.col(column)
    temporal = isinstance(
        df.schema[column].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)
    )
    wanted = {"year": (year, 1, 4, "yyyy"), "month": (month, 6, 2, "MM"),
              "day": (day, 9, 2, "dd"), "hour": (hour, 12, 2, "HH")}
    parts = {}
    for name, (keep, start, length, pattern) in wanted.items():
        if keep:
            parts[name] = (
                F.date_format(source, pattern) if temporal else F.substring(source, start, length)
            )
    return df.withColumns(parts)
