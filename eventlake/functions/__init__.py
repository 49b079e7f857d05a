"""Column expressions shared by the lake's jobs. All are Spark built-ins, evaluated in the JVM."""

from eventlake.functions.json import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    json_type,
    parse_document,
)
from eventlake.functions.keys import date_parts, pad_partition_keys, percent_encode, shard_name
from eventlake.functions.time import event_time, ntz_micros, zone_suffix

__all__ = [
    "date_parts",
    "event_time",
    "json_boolean",
    "json_integer",
    "json_number",
    "json_string",
    "json_type",
    "ntz_micros",
    "pad_partition_keys",
    "parse_document",
    "percent_encode",
    "shard_name",
    "zone_suffix",
]
