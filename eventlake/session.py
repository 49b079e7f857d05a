"""Where a job may put intermediate and output data.

Jobs that write zones or cut lineage need a folder every executor can reach. That is the
cluster's checkpoint folder (``spark.checkpoint.dir``), read from the session. Only a local
session without one gets a private temporary folder, so the library also runs on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder path under the shared root; what the block wrote there is deleted at its end."""
    folder = fresh_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before overwriting data the plan still reads from, and to make retries after a
    lost executor start from written data instead of recomputing the whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
