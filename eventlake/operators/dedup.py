"""Keeping the latest version of each record.

Two forms, both one shuffle on the key and both safe when one key holds a large share of the
rows:

* ``latest_per_key`` keeps whole rows with ``row_number() == 1`` over a window. Spark plans a
  partial ``WindowGroupLimit`` before the shuffle, so every map task forwards at most one row
  per key, however many versions that key has.
* ``arg_max`` is an aggregate for ``groupBy(...).agg(...)``: the maximum of a struct whose
  leading fields are the ordering, trailing fields the wanted values. It merges map-side like
  any aggregate and never returns NULL for a group whose ordering values are all NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str] | list[Column],
    order_by: list[Column],
    tie_breakers: list[Column] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first row under ``order_by`` then ``tie_breakers``.

    Pass sort expressions, e.g. ``[F.col("timestamp").desc_nulls_last()]`` to keep the most
    recent row with NULL times losing to any time. NULL keys form one group. Without tie
    breakers the survivor among fully tied rows is arbitrary.
    """
    rank = f"__rank_{uuid.uuid4().hex[:8]}"
    window = Window.partitionBy(*keys).orderBy(*order_by, *(tie_breakers or []))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def arg_max(order: list[Column], values: dict[str, Column]) -> Column:
    """Aggregate: the ``values`` of the row with the greatest ``order`` tuple, as a struct.

    The tuple is compared field by field; put ``c.isNotNull()`` before a nullable field to make
    NULL lose, negate a number to prefer the smallest. Read results with ``.getField(name)``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [v.alias(name) for name, v in values.items()]
    return F.max(F.struct(*fields))
