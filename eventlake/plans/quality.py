"""Quality reports for the trusted zone's sign-off, one per data-quality dimension.

The registry tables drive the rules: ``event_kinds`` names the kinds producers may send and how
late each may land, ``kind_fields`` declares each kind's payload fields, their types, whether
they are required and which values are allowed. Kinds match the registry on exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json import json_type
from eventlake.functions.time import ntz_micros
from eventlake.operators.quality import uniqueness_report
from eventlake.plans.accounts import latest_status_per_account
from eventlake.plans.landing import (
    REJECT_CORRUPT,
    REJECT_NO_EVENT_ID,
    keep_latest_version,
    parse_lines,
    valid_lines,
    with_event_time,
    with_payload,
)
from eventlake.sources.tables import landing_lines, read_table

KIND = ["domain", "event_type"]
ENVELOPE_FIELDS = ["timestamp", "domain", "event_type"]
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _payload_entries(events: DataFrame) -> DataFrame:
    """One row per top-level payload key of each event: key, value (VARIANT) and its JSON type."""
    entries = events.select(
        "*", F.explode(F.try_variant_get(F.col("doc"), "$.data", "map<string,variant>")).alias("field", "value")
    )
    return entries.withColumn("value_type", F.schema_of_variant("value"))


def _missing(path: str):
    t = json_type(F.col("doc"), path)
    return t.isNull() | (t == "VOID")


# -- uniqueness ------------------------------------------------------------------------------


def uniqueness_by_stage(lines: DataFrame) -> DataFrame:
    valid = valid_lines(lines)
    landing = uniqueness_report(valid, ["event_id"]).select(F.lit("landing").alias("stage"), "*")
    raw = uniqueness_report(keep_latest_version(valid), ["event_id"]).select(F.lit("raw").alias("stage"), "*")
    return landing.unionByName(raw)


def event_id_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of event_id over valid landing lines and over the latest events."""
    return uniqueness_by_stage(landing_lines(spark, source_dir))


# -- completeness ----------------------------------------------------------------------------


def completeness(events: DataFrame, kinds: DataFrame, fields: DataFrame) -> DataFrame:
    registry = kinds.select("kind_id", *KIND)
    rows = with_payload(events).join(registry, KIND, "left")
    envelope = rows.groupBy("kind_id").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(_missing(f"$.{f}")).alias(f) for f in ENVELOPE_FIELDS],
        F.count_if(F.col("data_id").isNull()).alias("_id_missing"),
    )
    envelope_rules = envelope.select(
        "kind_id", "rows_checked", "_id_missing",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("rows_failed")) for f in ENVELOPE_FIELDS])).alias("r"),
    )
    # payload keys present with a non-null value, counted per kind and key
    present = (
        _payload_entries(rows.where(F.col("kind_id").isNotNull()))
        .where((F.col("value_type") != "VOID") & (F.col("field") != "id"))
        .groupBy("kind_id", "field")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    required = fields.where(F.col("required")).select("kind_id", "field").distinct()
    per_kind = registry.select("kind_id").join(
        envelope.select("kind_id", "rows_checked", "_id_missing"), "kind_id", "left"
    )
    checked = F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint")
    payload = (
        required.join(per_kind, "kind_id", "left")
        .join(present, ["kind_id", "field"], "left")
        .select(
            "kind_id",
            "field",
            checked.alias("rows_checked"),
            F.when(F.col("field") == "id", F.coalesce(F.col("_id_missing"), F.lit(0)))
            .otherwise(checked - F.coalesce(F.col("present"), F.lit(0)))
            .cast("bigint")
            .alias("rows_failed"),
        )
    )
    no_kind = registry.sparkSession.range(1).select(F.lit(None).cast("int").alias("kind_id"))
    measured = envelope_rules.select(
        F.col("kind_id").alias("_kind"), F.col("r.field").alias("_field"), "rows_checked", "r.rows_failed"
    )
    # kind_id NULL stands for events of no registered kind, so the join is NULL-safe
    env_all = (
        registry.select("kind_id")
        .unionByName(no_kind)
        .select("kind_id", F.explode(F.array(*[F.lit(f) for f in ENVELOPE_FIELDS])).alias("field"))
        .join(
            measured,
            F.col("kind_id").eqNullSafe(F.col("_kind")) & (F.col("field") == F.col("_field")),
            "left",
        )
        .select(
            "kind_id",
            "field",
            F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce(F.col("rows_failed"), F.lit(0)).cast("bigint").alias("rows_failed"),
        )
    )
    return env_all.unionByName(payload).select(F.col("kind_id").cast("int"), "field", "rows_checked", "rows_failed")


def completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events missing a required envelope or payload field, per registered kind and field."""
    events = keep_latest_version(valid_lines(landing_lines(spark, source_dir)))
    return completeness(events, read_table(spark, source_dir, "event_kinds"), read_table(spark, source_dir, "kind_fields"))


# -- validity --------------------------------------------------------------------------------

DECLARED_CHECKED_TYPES = ("bigint", "double", "boolean")


def _type_ok(field_type: str):
    """Whether a value's JSON type (``value_type``) fits a declared field type."""
    t = F.col("value_type")
    return {
        "bigint": t == "BIGINT",
        "double": t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        "boolean": t == "BOOLEAN",
    }[field_type]


def validity(lines: DataFrame, kinds: DataFrame, fields: DataFrame) -> DataFrame:
    """Rows checked and failed of every rule: on landing lines, on events and on payload fields."""
    parsed = parse_lines(lines)
    landing_rules = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason") == REJECT_CORRUPT).alias("corrupt"),
        F.count_if(F.col("reject_reason") == REJECT_NO_EVENT_ID).alias("no_event"),
    ).select(
        F.explode(F.array(
            F.struct(F.lit("corrupt_line").alias("rule"), F.col("rows").alias("rows_checked"), F.col("corrupt").alias("rows_failed")),
            F.struct(F.lit("no_event_id").alias("rule"), F.col("rows").alias("rows_checked"), F.col("no_event").alias("rows_failed")),
        )).alias("r")
    ).select("r.*")

    events = keep_latest_version(valid_lines(lines))
    active = kinds.where(F.col("active")).select(*KIND, F.lit(True).alias("_active"))
    timed = with_event_time(events).join(active, KIND, "left")
    event_rules = timed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("event_id").rlike(UUID_PATTERN)).alias("fmt"),
        F.count_if(F.col("event_time").isNull()).alias("ts"),
        F.count_if(F.col("_active").isNull()).alias("unknown"),
    ).select(
        F.explode(F.array(
            F.struct(F.lit("event_id_format").alias("rule"), F.col("rows").alias("rows_checked"), F.col("fmt").alias("rows_failed")),
            F.struct(F.lit("timestamp_parse").alias("rule"), F.col("rows").alias("rows_checked"), F.col("ts").alias("rows_failed")),
            F.struct(F.lit("unknown_kind").alias("rule"), F.col("rows").alias("rows_checked"), F.col("unknown").alias("rows_failed")),
        )).alias("r")
    ).select("r.*")
    return landing_rules.unionByName(event_rules).unionByName(field_validity(events, kinds, fields))


def field_validity(events: DataFrame, kinds: DataFrame, fields: DataFrame) -> DataFrame:
    """The validity rules on payload fields alone; their names begin with the ``kind_id`` and a colon."""
    declared = fields.distinct()
    allowed_rules = declared.where(F.col("allowed_values").isNotNull()).select(
        "kind_id", "field", F.concat_ws(":", F.col("kind_id").cast("string"), "field").alias("rule"),
        F.lit("allowed").alias("check"), "allowed_values", F.lit(None).cast("string").alias("field_type"),
    )
    type_rules = declared.where(F.col("field_type").isin(*DECLARED_CHECKED_TYPES)).select(
        "kind_id", "field", F.concat_ws(":", F.col("kind_id").cast("string"), "field", F.lit("type")).alias("rule"),
        F.lit("type").alias("check"), F.lit(None).cast("array<string>").alias("allowed_values"), "field_type",
    )
    rules = allowed_rules.unionByName(type_rules)

    registry = kinds.select("kind_id", *KIND)
    entries = _payload_entries(with_payload(events).join(registry, KIND)).select(
        "kind_id", "field", "value", "value_type"
    )
    as_text = F.variant_get(F.col("value"), "$", "string")
    type_ok = F.lit(False)
    for name in DECLARED_CHECKED_TYPES:
        type_ok = F.when(F.col("field_type") == name, _type_ok(name)).otherwise(type_ok)
    is_allowed = F.col("check") == "allowed"
    applies = F.when(is_allowed, F.col("value_type") == "STRING").otherwise(F.col("value_type") != "VOID")
    fails = F.when(is_allowed, ~F.array_contains(F.col("allowed_values"), as_text)).otherwise(~type_ok)
    counted = entries.join(rules, ["kind_id", "field"]).where(applies).groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(fails).alias("rows_failed")
    )
    return rules.select("rule").distinct().join(counted, "rule", "left").select(
        "rule",
        F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.col("rows_failed"), F.lit(0)).cast("bigint").alias("rows_failed"),
    )


def validity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing lines and events breaking format, registry and allowed-value rules, per rule."""
    return validity(
        landing_lines(spark, source_dir),
        read_table(spark, source_dir, "event_kinds"),
        read_table(spark, source_dir, "kind_fields"),
    )


# -- consistency -----------------------------------------------------------------------------


def identity_conflicts(valid: DataFrame) -> DataFrame:
    per_event = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("domain", "event_type", "data_id")).alias("variants"),
        F.array_sort(F.collect_set("domain")).alias("domains"),
        F.array_sort(F.collect_set("data_id")).alias("data_ids"),
    )
    return per_event.where(F.col("variants") > 1)


def consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose versions disagree on kind, entity or domain."""
    return identity_conflicts(valid_lines(landing_lines(spark, source_dir)))


# -- timeliness ------------------------------------------------------------------------------


def timeliness(events: DataFrame, kinds: DataFrame) -> DataFrame:
    timed = with_event_time(events).join(kinds.select("kind_id", *KIND, "max_delay_minutes"), KIND)
    checked = timed.where(F.col("event_time").isNotNull())
    delay = ntz_micros(F.col("landed_at")) - ntz_micros(F.col("event_time"))
    per_kind = checked.groupBy("kind_id").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(delay > F.col("max_delay_minutes").cast("bigint") * 60_000_000).alias("rows_late"),
        F.count_if(F.col("event_time") > F.col("landed_at")).alias("rows_future"),
        F.max(delay).alias("_max"),
    )
    worst = F.when(F.col("_max") > 0, F.floor(F.col("_max") / 60_000_000)).cast("bigint")
    return per_kind.select("kind_id", "rows_checked", "rows_late", "rows_future", worst.alias("max_delay_minutes_seen"))


def timeliness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered kind: events landing later than allowed and events dated in the future."""
    events = keep_latest_version(valid_lines(landing_lines(spark, source_dir)))
    return timeliness(events, read_table(spark, source_dir, "event_kinds"))


# -- accuracy --------------------------------------------------------------------------------


def status_accuracy(events: DataFrame, accounts: DataFrame) -> DataFrame:
    latest = latest_status_per_account(events).withColumn("_e", F.lit(True))
    snapshot = accounts.select("account_id", F.col("status").alias("snapshot_status")).withColumn("_s", F.lit(True))
    both = snapshot.join(latest, "account_id", "full")
    outcome = (
        F.when(F.col("_e").isNull(), "no_events")
        .when(F.col("_s").isNull(), "missing_in_snapshot")
        .when(F.col("snapshot_status") == F.col("event_status"), "match")
        .otherwise("mismatch")
    )
    return both.select("account_id", "snapshot_status", "event_status", outcome.alias("outcome"))


def accuracy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's latest status from events against the account system's snapshot."""
    events = keep_latest_version(valid_lines(landing_lines(spark, source_dir)))
    return status_accuracy(events, read_table(spark, source_dir, "account_state"))


# -- registry coverage ---------------------------------------------------------------------


def registry_coverage(events: DataFrame, kinds: DataFrame) -> DataFrame:
    seen = events.groupBy(*KIND).agg(F.count(F.lit(1)).alias("rows"))
    registry = kinds.select(F.col("domain").alias("_d"), F.col("event_type").alias("_t"), "kind_id", "active")
    both = seen.join(
        registry, (seen["domain"] == registry["_d"]) & (seen["event_type"] == registry["_t"]), "full"
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("kind_id").isNull(), "unregistered")
        .when(~F.col("active") & (rows > 0), "retired_but_seen")
        .when(~F.col("active"), "retired")
        .when(rows == 0, "silent")
        .otherwise("ok")
    )
    return both.select(
        F.when(F.col("kind_id").isNull(), F.col("domain")).otherwise(F.col("_d")).alias("domain"),
        F.when(F.col("kind_id").isNull(), F.col("event_type")).otherwise(F.col("_t")).alias("event_type"),
        "kind_id", rows.alias("rows"), status.alias("status"),
    )


def kind_registry_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kinds seen in the feed against the registry: unregistered, retired, silent and ok kinds."""
    events = keep_latest_version(valid_lines(landing_lines(spark, source_dir)))
    return registry_coverage(events, read_table(spark, source_dir, "event_kinds"))


# -- scorecard -------------------------------------------------------------------------------


def _score(failed: str, checked: str):
    return F.when(F.col(checked) > 0, 1 - F.col(failed) / F.col(checked))


def scorecard(lines: DataFrame, kinds: DataFrame, fields: DataFrame, accounts: DataFrame, threshold: float = 0.99) -> DataFrame:
    """One row per registered kind with a score in [0, 1] per quality dimension.

    completeness and validity pool the kind's rules; consistency is the share of events whose
    versions agree on kind, entity and domain; uniqueness the number of distinct event ids for
    each valid landing line of the kind; timeliness the share landing in time;
    accuracy, for account status changes, the share of accounts matching the snapshot.
    ``passed`` requires events, and every available score to reach ``threshold``.
    """
    valid = valid_lines(lines)
    events = keep_latest_version(valid)
    registry = kinds.select("kind_id", *KIND)
    delivered = valid.groupBy(*KIND, "event_id").agg(F.count(F.lit(1)).alias("copies")).join(registry, KIND).groupBy("kind_id").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("copies").alias("lines")
    )
    comp = completeness(events, kinds, fields).where(F.col("kind_id").isNotNull()).groupBy("kind_id").agg(
        F.sum("rows_checked").alias("c_checked"), F.sum("rows_failed").alias("c_failed")
    )
    rules = field_validity(events, kinds, fields).where(F.col("rule").rlike(r"^\d+:"))
    val = rules.select(F.split("rule", ":")[0].cast("int").alias("kind_id"), "rows_checked", "rows_failed").groupBy(
        "kind_id"
    ).agg(F.sum("rows_checked").alias("v_checked"), F.sum("rows_failed").alias("v_failed"))
    conflicts = identity_conflicts(valid).select("event_id", F.lit(1).alias("_conflict"))
    cons = events.join(registry, KIND).join(conflicts, "event_id", "left").groupBy("kind_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("_conflict").alias("k_failed")
    )
    timely = timeliness(events, kinds).select(
        "kind_id", F.col("rows_checked").alias("t_checked"), F.col("rows_late").alias("t_failed")
    )
    acc = status_accuracy(events, accounts).agg(
        F.count(F.lit(1)).alias("a_checked"), F.count_if(F.col("outcome") != "match").alias("a_failed")
    )
    status_kind = kinds.where((F.col("domain") == "account") & (F.col("event_type") == "status-change")).select("kind_id")
    card = (
        kinds.select("kind_id", *KIND)
        .join(delivered, "kind_id", "left")
        .join(comp, "kind_id", "left")
        .join(val, "kind_id", "left")
        .join(cons, "kind_id", "left")
        .join(timely, "kind_id", "left")
        .join(status_kind.withColumn("_acc", F.lit(True)), "kind_id", "left")
        .join(acc.withColumn("_acc", F.lit(True)), "_acc", "left")
    )
    scores = {
        "completeness": _score("c_failed", "c_checked"),
        "validity": _score("v_failed", "v_checked"),
        "consistency": _score("k_failed", "events"),
        "uniqueness": F.col("ids") / F.col("lines"),
        "timeliness": _score("t_failed", "t_checked"),
        "accuracy": _score("a_failed", "a_checked"),
    }
    passed = F.coalesce(F.col("events") > 0, F.lit(False))
    for s in scores.values():
        passed = passed & F.coalesce(s >= threshold, F.lit(True))
    return card.select(
        "kind_id", *KIND, F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        *[s.alias(n) for n, s in scores.items()], passed.alias("passed"),
    )


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the six quality dimensions per registered kind, for the trusted zone's sign-off."""
    return scorecard(
        landing_lines(spark, source_dir),
        read_table(spark, source_dir, "event_kinds"),
        read_table(spark, source_dir, "kind_fields"),
        read_table(spark, source_dir, "account_state"),
    )
