"""Reusable DataFrame steps: each takes a DataFrame and returns one (or a small report)."""

from eventlake.operators.dedup import arg_max, latest_per_key
from eventlake.operators.slicing import distinct_keys, split_by_key, time_slice

__all__ = ["arg_max", "distinct_keys", "latest_per_key", "split_by_key", "time_slice"]
