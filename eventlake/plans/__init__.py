"""The lake's jobs and reports.

Each public job takes ``(spark, source_dir)``, reads the input tables stored there as
``<source_dir>/<name>.parquet`` and returns a DataFrame. The DataFrame-level building blocks
they share (parsed landing lines, the latest version of every event) live in
:mod:`eventlake.plans.landing`, so the same reports can run over a raw zone read from disk.
"""
