"""Parquet writers: plain, partitioned, with save modes, and one dataset per key."""

from eventlake.sinks.parquet import (
    SAVE_MODES,
    write_parquet,
    write_partitioned,
    write_sharded,
)

__all__ = ["SAVE_MODES", "write_parquet", "write_partitioned", "write_sharded"]
