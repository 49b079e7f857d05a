"""Event time from the text timestamps producers send.

Accepted layouts: ``yyyy-MM-dd``, then ``T`` or one space, then ``HH:mm:ss``, optionally a
fraction of 1 to 6 digits, optionally ``Z`` or ``+hh:mm``/``-hh:mm``; or a bare ``yyyy-MM-dd``
(midnight). The wall clock is kept as sent: a zone suffix is reported, never applied, and the
result is a ``TIMESTAMP_NTZ``. Anything else, impossible dates included, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, separator, time, optional fraction, optional zone suffix
_FULL = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_EPOCH = "1970-01-01 00:00:00"


def event_time(text: Column) -> Column:
    """Parse a text timestamp to ``TIMESTAMP_NTZ`` (NULL when the layout is not accepted)."""
    full = text.rlike(_FULL)
    wall_clock = F.concat(
        F.regexp_extract(text, _FULL, 1),
        F.lit(" "),
        F.regexp_extract(text, _FULL, 2),
        F.regexp_extract(text, _FULL, 3),
    )
    parsed = F.when(full, wall_clock).when(text.rlike(_DATE_ONLY), text)
    # the layout is already checked; the cast rejects impossible dates and times
    return parsed.try_cast("timestamp_ntz")


def zone_suffix(text: Column) -> Column:
    """The ``Z`` or ``±hh:mm`` suffix of an accepted timestamp, NULL otherwise."""
    suffix = F.regexp_extract(text, _FULL, 4)
    return F.when(event_time(text).isNotNull() & (suffix != ""), suffix)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, independent of time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return floor_div(ntz_micros(end) - ntz_micros(start), 1_000_000)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return floor_div(ntz_micros(end) - ntz_micros(start), 60_000_000)
