"""Consistency audits between related tables.

Registration never checks stock or capacity, lines keep a price snapshot,
and payments and ledger entries are written apart from the lines, so
these figures drift.  Each audit reduces the large side per key first
(map-side partial aggregation), then joins one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.money import ledger_fee
from boxoffice.operators.relations import line_total
from boxoffice.sources.snapshot import Tables


def order_line_totals(t: Tables) -> DataFrame:
    """Sum of qty × unit price per order that has lines."""
    return t.purchase_lines.groupBy("order_id").agg(
        F.try_sum(line_total(F.col("unit_price_cents"), F.col("qty"))).alias("line_total_cents")
    )


def tier_price_drift(t: Tables) -> DataFrame:
    """Lines sold at a price other than their tier's current price."""
    tiers = t.ticket_tiers.select("ticket_id", "price_cents")
    return (
        t.purchase_lines.select("order_item_id", "ticket_id", "unit_price_cents")
        .join(tiers, "ticket_id")
        .filter(F.col("unit_price_cents") != F.col("price_cents"))
        .select(
            "order_item_id",
            "ticket_id",
            "unit_price_cents",
            "price_cents",
            (F.col("unit_price_cents") - F.col("price_cents")).alias("diff_cents"),
        )
    )


def oversold_tiers(t: Tables) -> DataFrame:
    """Tiers whose holdings exceed their stock or their event's capacity."""
    held = t.purchase_lines.groupBy("ticket_id").agg(F.sum("qty").alias("held_qty"))
    tiers = t.ticket_tiers.select("ticket_id", "event_id", "qty_total").join(held, "ticket_id", "left")
    tiers = tiers.withColumn("held_qty", F.coalesce(F.col("held_qty"), F.lit(0)).cast("bigint"))
    per_event = tiers.groupBy("event_id").agg(F.sum("held_qty").alias("event_held_qty"))
    events = t.event_listings.select("event_id", "capacity")
    return (
        tiers.join(per_event, "event_id", "left")
        .join(events, "event_id", "left")
        .filter(
            (F.col("held_qty") > F.col("qty_total")) | (F.col("event_held_qty") > F.col("capacity"))
        )
        .select("ticket_id", "event_id", "qty_total", "held_qty", "capacity", "event_held_qty")
    )


def payment_amount_mismatches(t: Tables) -> DataFrame:
    """Payments whose amount is not the total of their order's lines."""
    return (
        t.payments.select("payment_id", "order_id", "status", "amount_cents")
        .join(order_line_totals(t), "order_id", "left")
        .filter(
            F.col("line_total_cents").isNull()
            | ~F.col("amount_cents").eqNullSafe(F.col("line_total_cents"))
        )
        .select("payment_id", "order_id", "status", "amount_cents", "line_total_cents")
    )


def ledger_reconciliation(t: Tables) -> DataFrame:
    """Orders whose fee entries are missing, repeated or not 7% of the lines.

    Purchases, line totals and ledger sums are stacked as partial rows
    keyed by order_id and combined in one grouped shuffle.
    """
    none_long = F.lit(None).cast("bigint")
    purchases = t.purchases.select(
        "order_id", F.lit(1).alias("in_p"), none_long.alias("line_total_cents"),
        F.lit(0).cast("bigint").alias("ledger_rows"), none_long.alias("ledger_fee_cents"),
    )
    lines = order_line_totals(t).select(
        "order_id", F.lit(0).alias("in_p"), "line_total_cents",
        F.lit(0).cast("bigint").alias("ledger_rows"), none_long.alias("ledger_fee_cents"),
    )
    ledger = t.fee_ledger.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("platform_fee_cents").alias("ledger_fee_cents")
    ).select(
        "order_id", F.lit(0).alias("in_p"), none_long.alias("line_total_cents"),
        "ledger_rows", "ledger_fee_cents",
    )
    combined = (
        purchases.unionByName(lines)
        .unionByName(ledger)
        .groupBy("order_id")
        .agg(
            (F.max("in_p") > 0).alias("in_purchases"),
            F.max("line_total_cents").alias("line_total_cents"),
            F.sum("ledger_rows").cast("bigint").alias("ledger_rows"),
            F.max("ledger_fee_cents").alias("ledger_fee_cents"),
        )
        .filter(F.col("in_purchases") | (F.col("ledger_rows") > 0))
        .withColumn("expected_fee_cents", ledger_fee(F.col("line_total_cents")))
    )
    return combined.filter(
        (F.col("ledger_rows") != 1) | ~F.col("ledger_fee_cents").eqNullSafe(F.col("expected_fee_cents"))
    ).select(
        "order_id", "in_purchases", "line_total_cents", "expected_fee_cents", "ledger_rows", "ledger_fee_cents"
    )
