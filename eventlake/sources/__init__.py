"""Readers: landing files, landing tables and the lake's own zones."""
from eventlake.sources.tables import LANDING_SCHEMA, read_table
from eventlake.sources.zones import ZONE_PARTITIONS, read_zone

__all__ = [
    "LANDING_SCHEMA",
    "ZONE_PARTITIONS",
    "read_table",
    "read_zone",
]
