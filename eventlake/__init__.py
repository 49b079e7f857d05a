"""eventlake: turn raw application events into trusted, query-ready datasets on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``eventlake.sources``   readers for landing files, landing tables and the lake's zones
* ``eventlake.functions`` column expressions (JSON access, event time, partition keys, shard names)
* ``eventlake.operators`` reusable steps: keep-latest, time slices, quality checks, as-of join, SQL step
* ``eventlake.sinks``     Parquet writers: partitioned, save modes, one dataset per key
* ``eventlake.plans``     the lake's jobs and reports, each a function of ``(spark, source_dir)``
* ``eventlake.streaming`` the same jobs fed by a stream of landing files

Every function uses the caller's ``SparkSession``; only small summaries come back to the driver.
"""

__version__ = "0.1.0"
