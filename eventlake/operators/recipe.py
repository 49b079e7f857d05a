"""Step recipes: an ordered list of cleansing, quality and transformation steps.

A recipe is plain data, e.g. loaded from YAML with ``yaml.safe_load``::

    [{"family": "cleansing", "step": "latest_per_key", "args": {...}},
     {"family": "quality", "step": "check_unique", "args": {"keys": ["event_id"]}},
     {"family": "transformation", "step": "date_parts", "args": {"column": "timestamp"}}]

Steps run in list order and may repeat. An unknown family or step raises before anything runs.
A step may also be any callable ``DataFrame -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.keys import date_parts, pad_partition_keys
from eventlake.operators.dedup import latest_per_key
from eventlake.operators.quality import check_unique
from eventlake.operators.slicing import time_slice
from eventlake.operators.sql import sql_step


def _latest(df: DataFrame, keys: list[str], order_by: str, tie_breakers: list[str] | None = None) -> DataFrame:
    return latest_per_key(
        df, keys, [F.col(order_by).desc_nulls_last()], [F.col(c).desc() for c in tie_breakers or []]
    )


STEPS: dict[str, dict[str, Callable[..., DataFrame]]] = {
    "cleansing": {"latest_per_key": _latest},
    "quality": {"check_unique": check_unique},
    "transformation": {
        "date_parts": date_parts,
        "time_slice": time_slice,
        "pad_partition_keys": pad_partition_keys,
        "sql": sql_step,
    },
}


def _resolve(step: Any) -> Callable[[DataFrame], DataFrame]:
    if callable(step):
        return step
    family, name, args = step.get("family"), step.get("step"), step.get("args") or {}
    if family not in STEPS:
        raise KeyError(f"unknown step family {family!r}; known: {sorted(STEPS)}")
    if name not in STEPS[family]:
        raise KeyError(f"unknown {family} step {name!r}; known: {sorted(STEPS[family])}")
    fn = STEPS[family][name]
    return lambda df: fn(df, **args)


def table_recipe(df: DataFrame, steps: list[Any]) -> DataFrame:
    """Apply ``steps`` to ``df`` in order and return the result."""
    resolved = [_resolve(s) for s in steps]
    for step in resolved:
        df = df.transform(step)
    return df
