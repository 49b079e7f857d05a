"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import fresh_dir


#: Removes a query's shuffle files as soon as it ends. A stored table is read back from its own files.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path, before = fresh_dir(spark, label), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once all that was derived from them is stored itself."""
    for table in tables:
        spark, folder = table.sparkSession, _folders.pop(table)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Each round takes the least label among a node's neighbours and then the label of that label, so
    distances halve and long chains settle in few rounds.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = stored(lower.join(jump, "via", "left").select("node", F.least("via", "further").alias("component"), "old"), "labels")
        discard(labels)
        labels = after
        if after.filter("component <> old").isEmpty():
            discard(edges)
            return after.select("node", "component")
