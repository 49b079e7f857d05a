"""Orders, payments, refunds, cancellations and catalog prices from the shop's events.

Amounts count only when they are JSON numbers (a quoted price is skipped), ids only when JSON
integers. Currencies are never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json import json_integer, json_number, json_string, json_type
from eventlake.functions.time import ntz_micros
from eventlake.operators.asof import asof_join
from eventlake.operators.dedup import arg_max
from eventlake.plans.landing import events_of, source_events

ORDER_FLOW = ["order-placed", "payment", "order-cancelled", "refund"]


def failed_payment_list(events: DataFrame) -> DataFrame:
    payments = events_of(events, "shop", "payment")
    failed = payments.where(json_string(F.col("doc"), "$.data.status") == "failed")
    return failed.select(
        "event_id",
        F.col("data_id").alias("order_id"),
        json_number(F.col("doc"), "$.data.amount").alias("amount"),
        json_string(F.col("doc"), "$.data.currency").alias("currency"),
        json_string(F.col("doc"), "$.data.method").alias("method"),
        F.col("event_time").alias("event_time"),
    )


def failed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed payment attempts with amount, currency, method and time."""
    return failed_payment_list(source_events(spark, source_dir))


def lifecycle(events: DataFrame) -> DataFrame:
    """One row per order id seen in the order flow, with the extra ``paid`` flag."""
    flow = events_of(events, "shop", *ORDER_FLOW).where(F.col("data_id").isNotNull())
    kind = F.col("event_type")
    amount = json_number(F.col("doc"), "$.data.amount")
    succeeded = F.coalesce(
        (kind == "payment") & (json_string(F.col("doc"), "$.data.status") == "succeeded"), F.lit(False)
    )
    placed = kind == "order-placed"
    # earliest placement wins, ties to the greater line; rows of other kinds never win
    first_placement = arg_max(
        [placed, F.col("event_time").isNotNull(), -ntz_micros(F.col("event_time")), F.col("line")],
        {
            "total": json_number(F.col("doc"), "$.data.total"),
            "account_id": json_integer(F.col("doc"), "$.data.account_id"),
        },
    )
    orders = flow.groupBy(F.col("data_id").alias("order_id")).agg(
        F.max(placed).alias("has_placement"),
        F.min(F.when(placed, F.col("event_time"))).alias("placed_at"),
        first_placement.alias("first"),
        F.sum(F.when(succeeded, amount)).alias("paid_amount"),
        F.max(succeeded).alias("paid"),
        F.count_if(kind == "payment").alias("payments"),
        F.max(kind == "order-cancelled").alias("cancelled"),
        F.sum(F.when(kind == "refund", amount)).alias("refunded_amount"),
    )
    return orders.select(
        "order_id",
        F.when(F.col("has_placement"), F.col("first.account_id")).alias("account_id"),
        "placed_at",
        F.when(F.col("has_placement"), F.col("first.total")).alias("total"),
        "paid_amount",
        "payments",
        "cancelled",
        "refunded_amount",
        "has_placement",
        "paid",
    )


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's placement, payments, cancellation and refunds joined into one row."""
    return lifecycle(source_events(spark, source_dir)).drop("has_placement", "paid")


def unpaid_orders(events: DataFrame) -> DataFrame:
    orders = lifecycle(events)
    return orders.where(F.col("has_placement") & ~F.col("paid") & ~F.col("cancelled")).select(
        "order_id", "placed_at", "total"
    )


def orders_without_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placed orders never successfully paid nor cancelled."""
    return unpaid_orders(source_events(spark, source_dir))


def orphans(events: DataFrame) -> DataFrame:
    followers = events_of(events, "shop", "payment", "order-cancelled", "refund")
    placed_ids = (
        events.where((F.col("domain") == "shop") & (F.col("event_type") == "order-placed"))
        .where(F.col("data_id").isNotNull())
        .select("data_id")
        .distinct()
    )
    # an anti join keeps NULL ids too: they never equal a placed order
    return followers.join(placed_ids, "data_id", "left_anti").select(
        "event_id", "event_type", F.col("data_id").alias("order_id"), "event_time"
    )


def orphan_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, cancellations and refunds for orders never placed in the feed."""
    return orphans(source_events(spark, source_dir))


def exploded_items(events: DataFrame) -> DataFrame:
    placed = events_of(events, "shop", "order-placed").where(
        json_type(F.col("doc"), "$.data.items").startswith("ARRAY")
    )
    items = placed.select(
        "event_id",
        F.col("data_id").alias("order_id"),
        "event_time",
        F.posexplode(F.variant_get(F.col("doc"), "$.data.items", "array<variant>")).alias("pos", "item"),
    )
    item = F.col("item")
    qty = json_integer(item, "$.qty")
    unit_price = json_number(item, "$.unit_price")
    return items.select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "order_id",
        json_integer(item, "$.sku").alias("sku"),
        qty.alias("qty"),
        unit_price.alias("unit_price"),
        (qty * unit_price).alias("line_amount"),
        "event_time",
    )


def order_items_exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item of each placed order, with quantity, unit price and line amount."""
    return exploded_items(source_events(spark, source_dir)).drop("event_time")


def prices_at_order_time(events: DataFrame) -> DataFrame:
    items = exploded_items(events).where(F.col("sku").isNotNull() & F.col("event_time").isNotNull())
    changes = events_of(events, "catalog", "price-change").where(
        F.col("data_id").isNotNull() & F.col("event_time").isNotNull()
    )
    prices = changes.select(
        F.col("data_id").alias("price_sku"),
        F.col("event_time").alias("price_time"),
        "line",
        json_number(F.col("doc"), "$.data.new_price").alias("catalog_price"),
    ).where(F.col("catalog_price").isNotNull())
    joined = asof_join(
        items.select("event_id", "position", "sku", "unit_price", "event_time"),
        prices,
        left_key="sku",
        left_time="event_time",
        right_key="price_sku",
        right_time="price_time",
        right_tiebreak="line",
        right_values=["catalog_price"],
    )
    return joined.select("event_id", "position", "sku", "unit_price", "catalog_price", "price_time")


def price_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each ordered item, the catalog price in effect when the order was placed."""
    return prices_at_order_time(source_events(spark, source_dir))


def successful_payments(events: DataFrame) -> DataFrame:
    """Payments that went through, with their ``day``, ``currency`` and ``amount``; other columns stay."""
    payments = events_of(events, "shop", "payment")
    amount = json_number(F.col("doc"), "$.data.amount")
    ok = payments.where(
        (json_string(F.col("doc"), "$.data.status") == "succeeded") & F.col("event_time").isNotNull() & amount.isNotNull()
    )
    return ok.withColumns(
        {"day": F.to_date("event_time"), "currency": json_string(F.col("doc"), "$.data.currency"), "amount": amount}
    )


def revenue(events: DataFrame) -> DataFrame:
    return successful_payments(events).groupBy("day", "currency").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )


def revenue_by_currency_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payment amounts summed per day and currency, without conversion."""
    return revenue(source_events(spark, source_dir))
