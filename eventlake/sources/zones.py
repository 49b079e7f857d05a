"""Reading the raw and trusted zones back.

Zones are Parquet partitioned by ``year/month/day`` text. They are always read with a declared
schema, so ``month=03`` stays ``'03'``. Hive-style directories cannot tell an empty value from
NULL (both are written as the default partition), so the reader restores empty parts from the
row's own ``timestamp``, of which the parts are prefixes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.sources.files import files_under

ZONE_PARTITIONS = ["year", "month", "day"]

# the columns of an event row in the raw and trusted zones, partition columns last
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("data_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

_POSITIONS = {"year": (1, 4), "month": (6, 2), "day": (9, 2)}


def restore_empty_parts(df: DataFrame) -> DataFrame:
    """Give back empty calendar parts that the directory layout stored as NULL."""
    ts = F.col("timestamp")
    return df.withColumns(
        {
            p: F.when(F.col(p).isNull() & ts.isNotNull(), F.substring(ts, start, length)).otherwise(
                F.col(p)
            )
            for p, (start, length) in _POSITIONS.items()
        }
    )


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read Parquet as stored, or None if nothing has been written yet; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def dataset_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` that hold data files, at any depth."""
    return sorted(r[0] for r in files_under(spark, root).where("name LIKE '%/%'").select(F.split_part("name", F.lit("/"), F.lit(1))).distinct().collect())


def read_zone(
    spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read a zone dataset written by this library, partition values as text."""
    return restore_empty_parts(spark.read.schema(schema).parquet(path)).select(
        *[f.name for f in schema.fields]
    )
