"""The SQL step: continue a chain of DataFrame steps with arbitrary Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_step(
    df: DataFrame,
    query: str,
    view_name: str = "tmp",
    tables: dict[str, DataFrame] | None = None,
    args: dict[str, object] | None = None,
) -> DataFrame:
    """Expose ``df`` (and any extra ``tables``) as temporary views and return ``query``'s result.

    ``args`` are bound as named parameters (``:name`` in the text), never pasted into it. The
    views are dropped once the query is analysed, so the same name can be used again in the
    session; the returned DataFrame stays usable.
    """
    spark = df.sparkSession
    views = {view_name: df, **(tables or {})}
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    try:
        result = spark.sql(query, args=args)
        result.schema  # analyse now, while the views exist
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
    return result
