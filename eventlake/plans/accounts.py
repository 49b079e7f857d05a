"""Account activity: logins, status and plan changes, sessions, cross-domain profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.json import json_boolean, json_integer, json_string
from eventlake.functions.text import normalize_text
from eventlake.operators.dedup import arg_max
from eventlake.plans.landing import events_of, source_events, with_event_time
from eventlake.sources.tables import read_table


# plan names counted in their own column of the transition matrix
PLANS = ["free", "starter", "team", "business", "enterprise"]


def successful_logins(events: DataFrame) -> DataFrame:
    logins = events_of(events, "account", "login")
    return logins.where(
        (json_boolean(F.col("doc"), "$.data.success") == F.lit(True))
        & F.col("data_id").isNotNull()
        & F.col("event_time").isNotNull()
    )


def daily_active(events: DataFrame) -> DataFrame:
    return successful_logins(events).groupBy(F.to_date(F.col("event_time")).alias("day")).agg(
        F.count_distinct("data_id").alias("active_accounts"),
        F.count(F.lit(1)).alias("logins"),
    )


def daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts with a successful login, and the number of such logins, per day."""
    return daily_active(source_events(spark, source_dir))


def status_changes(events: DataFrame) -> DataFrame:
    changes = events_of(events, "account", "status-change")
    return changes.where(F.col("data_id").isNotNull() & F.col("event_time").isNotNull())


def status_history(events: DataFrame) -> DataFrame:
    """Status intervals per account: each change is valid until the account's next change.

    Ordering is by event time, then line text. The next and previous change are found inside
    each account-day first; only a day's first and last change look across days, through a
    per-account window over one summary row per active day. No task sorts all of one
    account's changes, however many it has.
    """
    changes = status_changes(events).select(
        "event_id",
        F.col("data_id").alias("account_id"),
        F.to_date(F.col("event_time")).alias("day"),
        json_string(F.col("doc"), "$.data.new_status").alias("status"),
        json_string(F.col("doc"), "$.data.old_status").alias("reported_old_status"),
        F.col("event_time").alias("valid_from"),
        "line",
    )
    in_day = Window.partitionBy("account_id", "day").orderBy("valid_from", "line")
    local = changes.withColumns(
        {
            "_next": F.lead("valid_from").over(in_day),
            "_prev_status": F.lag("status").over(in_day),
            "_pos": F.row_number().over(in_day),
        }
    )
    days = changes.groupBy("account_id", "day").agg(
        F.min(F.struct("valid_from", "line")).getField("valid_from").alias("_first_time"),
        F.max(F.struct("valid_from", "line", "status")).getField("status").alias("_last_status"),
    )
    across = Window.partitionBy("account_id").orderBy("day")
    linked = days.select(
        "account_id",
        "day",
        F.lead("_first_time").over(across).alias("_next_day_first"),
        F.lag("_last_status").over(across).alias("_prev_day_last"),
    )
    history = local.join(linked, ["account_id", "day"]).select(
        "event_id",
        "account_id",
        "status",
        "valid_from",
        F.coalesce(F.col("_next"), F.col("_next_day_first")).alias("valid_to"),
        F.when(F.col("_pos") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev_status")).alias("previous_status"),
        "reported_old_status",
    )
    chain_break = (
        F.col("previous_status").isNotNull()
        & F.col("reported_old_status").isNotNull()
        & (F.col("previous_status") != F.col("reported_old_status"))
    )
    return history.select(
        "event_id", "account_id", "status", "valid_from", "valid_to",
        "previous_status", "reported_old_status", chain_break.alias("chain_break"),
    )


def account_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's status as validity intervals, flagging breaks in the reported chain."""
    return status_history(source_events(spark, source_dir))


def failed_logins(events: DataFrame) -> DataFrame:
    logins = events_of(events, "account", "login")
    return logins.where(
        (json_boolean(F.col("doc"), "$.data.success") == F.lit(False))
        & F.col("data_id").isNotNull()
        & F.col("event_time").isNotNull()
    )


def failure_bursts(failed: DataFrame, threshold: int = 3) -> DataFrame:
    """Accounts with at least ``threshold`` failures in a 10-minute window sliding by 5."""
    windows = failed.groupBy(
        F.col("data_id").alias("account_id"), F.window(F.col("event_time"), "10 minutes", "5 minutes").alias("w")
    ).agg(F.count(F.lit(1)).alias("failures"))
    return windows.where(F.col("failures") >= threshold).select(
        "account_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "failures",
    )


def login_failure_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with bursts of at least three failed logins in sliding ten-minute windows."""
    return failure_bursts(failed_logins(source_events(spark, source_dir)))


def activity_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions per account; a gap of more than ``idle_minutes`` starts a new one.

    Built in two levels so that a very active account is never sorted in one task:

    1. Sessions within each account and calendar day, with Spark's session windows. A gap
       one microsecond longer than the idle limit makes an event exactly ``idle_minutes`` after
       the previous one continue the session.
    2. Day sessions that touch across midnight are chained. Inside a day, consecutive sessions
       are separated by more than ``idle_minutes``, so an account has at most
       ``24 * 60 / idle_minutes`` of them per day: the per-account window that chains them
       runs over a number of rows bounded by the time span, not by the event count.
    """
    rows = with_event_time(events.where(F.col("domain") == "account")).where(
        F.col("data_id").isNotNull() & F.col("event_time").isNotNull()
    )
    t = F.col("event_time")
    per_day = rows.groupBy(
        F.col("data_id").alias("account_id"),
        F.to_date(t).alias("day"),
        F.session_window(t, f"{idle_minutes} minutes").alias("s"),
    ).agg(
        F.min(t).alias("first_event"),
        F.max(t).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("event_type").alias("types"),
    )
    chain = Window.partitionBy("account_id").orderBy("first_event")
    gap = F.col("first_event") > F.lag("last_event").over(chain) + F.expr(f"INTERVAL {idle_minutes} MINUTES")
    starts = F.coalesce(gap, F.lit(True)).cast("int")
    numbered = per_day.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("account_id", "_session").agg(
        F.min("first_event").alias("session_start"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("bigint").alias("kinds"),
    )
    return sessions.select(
        "account_id",
        "session_start",
        (F.col("last_event") + F.expr(f"INTERVAL {idle_minutes} MINUTES")).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        "kinds",
    )


def account_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's events grouped into sessions separated by more than 30 idle minutes."""
    return activity_sessions(source_events(spark, source_dir))


def status_reasons(events: DataFrame, top: int = 20) -> DataFrame:
    changes = events_of(events, "account", "status-change")
    reasons = changes.select(normalize_text(json_string(F.col("doc"), "$.data.reason")).alias("reason"))
    counts = (
        reasons.where(F.col("reason").isNotNull() & (F.col("reason") != ""))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    leaders = counts.orderBy(F.col("events").desc(), F.col("reason").asc()).limit(top)
    w = Window.orderBy(F.col("events").desc(), F.col("reason").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "reason", "events")


def top_status_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most common reasons for status changes after Unicode and white-space clean-up."""
    return status_reasons(source_events(spark, source_dir))


def cross_domain_activity(events: DataFrame, accounts: DataFrame) -> DataFrame:
    timed = with_event_time(events)
    doc_account = json_integer(F.col("doc"), "$.data.account_id")
    kind = F.struct("domain", "event_type")

    def of(domain: str, event_type: str):
        return kind == F.struct(F.lit(domain).alias("domain"), F.lit(event_type).alias("event_type"))

    logins = timed.where(of("account", "login")).select(
        F.col("data_id").alias("account_id"), F.lit("logins").alias("what"), "event_time"
    )
    by_payload = (
        timed.where(of("shop", "order-placed") | of("support", "ticket-opened") | of("billing", "invoice.issued"))
        .withColumn("doc", F.try_parse_json("line"))
        .select(
            doc_account.alias("account_id"),
            F.when(F.col("domain") == "shop", "orders")
            .when(F.col("domain") == "support", "tickets")
            .otherwise("invoices")
            .alias("what"),
            "event_time",
        )
    )
    activity = (
        logins.unionByName(by_payload)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            *[F.count_if(F.col("what") == w).alias(w) for w in ("logins", "orders", "tickets", "invoices")],
            F.max("event_time").alias("last_seen"),
        )
    )
    profile = accounts.select("account_id", "status").join(activity, "account_id", "left")
    return profile.select(
        "account_id",
        "status",
        *[F.coalesce(F.col(w), F.lit(0)).cast("bigint").alias(w) for w in ("logins", "orders", "tickets", "invoices")],
        "last_seen",
    )


def account_cross_domain_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each snapshot account: logins, orders, tickets, invoices and when last seen."""
    return cross_domain_activity(source_events(spark, source_dir), read_table(spark, source_dir, "account_state"))


def plan_transitions(events: DataFrame) -> DataFrame:
    changes = events_of(events, "account", "plan-change").where(F.col("event_time").isNotNull())
    rows = changes.select(
        F.date_format(F.col("event_time"), "yyyy-MM").alias("month"),
        json_string(F.col("doc"), "$.data.old_plan").alias("from_plan"),
        json_string(F.col("doc"), "$.data.new_plan").alias("to_plan"),
    )
    known = F.col("to_plan").isin(*PLANS)
    return rows.groupBy("month", "from_plan").agg(
        *[F.count_if(F.col("to_plan") == p).alias(f"to_{p}") for p in PLANS],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("to_other"),
    )


def plan_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly plan changes pivoted into a from-plan by to-plan matrix of counts."""
    return plan_transitions(source_events(spark, source_dir))


def latest_status_per_account(events: DataFrame) -> DataFrame:
    """The newest status change of each account (ties to the greater line)."""
    changes = status_changes(events)
    pick = arg_max(
        [F.col("event_time"), F.col("line")], {"status": json_string(F.col("doc"), "$.data.new_status"), "event_time": F.col("event_time")}
    )
    latest = changes.groupBy(F.col("data_id").alias("account_id")).agg(pick.alias("p"))
    return latest.select("account_id", F.col("p.status").alias("event_status"), F.col("p.event_time").alias("event_time"))
