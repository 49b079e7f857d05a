"""Named input tables stored as ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# one row per physical line of a landing file, as loaded
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing lines table (file_name, line_no, landed_at, line)."""
    return read_table(spark, source_dir, "landing_lines")
