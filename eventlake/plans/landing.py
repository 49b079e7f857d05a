"""From landing lines to events.

A landing line is *valid* when its text is one JSON object whose ``event_id`` is a JSON
string. Every other line is a reject: ``corrupt`` when the text is not one JSON object (empty
lines, truncated text, arrays, HTML error pages), ``no_event_id`` when the object has no usable
``event_id``. A missing ``data.id`` does not make a line a reject.

From a valid line the envelope is read by JSON type: ``timestamp``, ``domain`` and
``event_type`` only when JSON strings (kept exactly as sent), ``data_id`` only when
``data.id`` is a JSON integer.

The latest version of each event wins: the greatest ``timestamp`` text in code-point order,
NULL losing to any text, ties to the greater line text. Copies of one line are therefore one
candidate. The surviving rows, with calendar parts cut from the timestamp text, are the raw
zone's rows, here called *latest events*.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json import (
    allow_repeated_keys,
    is_json_object_text,
    json_integer,
    json_string,
    parse_document,
)
from eventlake.functions.keys import date_parts
from eventlake.functions.time import event_time, zone_suffix
from eventlake.operators.dedup import latest_per_key
from eventlake.sources.tables import landing_lines
from eventlake.sources.zones import EVENT_COLUMNS

REJECT_CORRUPT = "corrupt"
REJECT_NO_EVENT_ID = "no_event_id"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the envelope fields and a ``reject_reason`` (NULL for valid lines) to landing lines."""
    allow_repeated_keys(lines.sparkSession)
    doc = parse_document(F.col("line"))
    parsed = lines.withColumn("doc", doc)
    is_object = is_json_object_text(F.col("line"), F.col("doc"))
    event_id = F.when(is_object, json_string(F.col("doc"), "$.event_id"))
    return parsed.withColumns(
        {
            "reject_reason": F.when(~is_object, F.lit(REJECT_CORRUPT)).when(
                event_id.isNull(), F.lit(REJECT_NO_EVENT_ID)
            ),
            "event_id": event_id,
            "timestamp": json_string(F.col("doc"), "$.timestamp"),
            "domain": json_string(F.col("doc"), "$.domain"),
            "event_type": json_string(F.col("doc"), "$.event_type"),
            "data_id": json_integer(F.col("doc"), "$.data.id"),
        }
    )


def _rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``keep`` holds, computed from one JSON parse.

    A plain filter on parsed fields is pushed below the projection that parses, and then
    parses each line again for every condition it tests (about three times slower). Emitting
    the kept rows through a generator keeps the parse where it is: one per line.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


# columns of a valid landing line: where it came from, its text and its envelope
VALID_COLUMNS = [
    "file_name", "line_no", "landed_at", "line", "event_id", "timestamp", "domain", "event_type", "data_id",
]


def valid_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that can enter the raw zone, with their envelope, repeated rows included.

    Columns: file_name, line_no, landed_at, line, event_id, timestamp, domain, event_type,
    data_id.
    """
    parsed = parse_lines(lines)
    return _rows_where(parsed, F.col("reject_reason").isNull(), [F.col(c) for c in VALID_COLUMNS])


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``(valid, rejected)`` lines from a single scan and parse, for jobs that write both.

    The parsed envelope is persisted while the block runs (a lost block is recomputed from
    the input) and released afterwards.
    """
    parsed = parse_lines(lines).drop("doc").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where(F.col("reject_reason").isNull()).select(*VALID_COLUMNS)
        rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "line_no", F.col("reject_reason").alias("reason"), "line"
        )
        yield valid, rejected
    finally:
        parsed.unpersist()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that cannot enter the raw zone: file_name, line_no, reason, line."""
    parsed = parse_lines(lines)
    columns = [F.col("file_name"), F.col("line_no"), F.col("reject_reason").alias("reason"), F.col("line")]
    return _rows_where(parsed, F.col("reject_reason").isNotNull(), columns)


def keep_latest_version(valid: DataFrame) -> DataFrame:
    """One row per event_id: the winning version, with ``landed_at`` of its earliest copy.

    Output: the raw zone columns plus ``landed_at``.
    """
    latest = latest_per_key(
        valid,
        ["event_id"],
        [F.col("timestamp").desc_nulls_last(), F.col("line").desc()],
        [F.col("landed_at").asc_nulls_last()],
    )
    return date_parts(latest, "timestamp").select(*EVENT_COLUMNS, "landed_at")


def latest_events(lines: DataFrame) -> DataFrame:
    """The latest version of every event in ``lines`` (raw zone columns plus ``landed_at``)."""
    return keep_latest_version(valid_lines(lines))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` (typed wall clock of ``timestamp``) and ``zone_suffix``."""
    return events.withColumns(
        {"event_time": event_time(F.col("timestamp")), "zone_suffix": zone_suffix(F.col("timestamp"))}
    )


def with_payload(events: DataFrame) -> DataFrame:
    """Add ``doc``, the event's JSON parsed as a VARIANT, for reading payload fields."""
    allow_repeated_keys(events.sparkSession)
    return events.withColumn("doc", parse_document(F.col("line")))


def events_of(events: DataFrame, domain: str, *event_types: str) -> DataFrame:
    """Events of one domain and some event types (exact text), with time and payload."""
    picked = events.where(F.col("domain") == domain)
    if event_types:
        picked = picked.where(F.col("event_type").isin(*event_types))
    return with_payload(with_event_time(picked))


# -- jobs over a source folder -------------------------------------------------------------


def source_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest events built from the landing lines table in ``source_dir``."""
    return latest_events(landing_lines(spark, source_dir))


def landing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows that cannot enter the raw zone, with the reason; repeated rows repeat."""
    return rejected_lines(landing_lines(spark, source_dir))


def timestamp_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every latest event's text timestamp with its typed wall-clock time and zone suffix."""
    events = with_event_time(source_events(spark, source_dir))
    return events.select("event_id", "timestamp", "event_time", "zone_suffix")
