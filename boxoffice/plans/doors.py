"""Admission lists: who may enter an event, with how many tickets, and who still has to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators.chain import SUCCEEDED
from boxoffice.sources.snapshot import Tables

#: An order is cancelled once all its payments have one of these statuses.
VOID = ("FAILED", "REFUNDED")


def door_lists(t: Tables) -> DataFrame:
    """One row per event and order that holds tickets for it, cancelled orders left out.

    Lines meet tiers and events as stored, not grouped, so that adaptive
    execution can split the lines of a very large event."""
    held = (
        t.purchase_lines.select("order_id", "ticket_id", "qty")
        .join(t.ticket_tiers.select("ticket_id", "event_id"), "ticket_id")
        .join(t.event_listings.select("event_id"), "event_id", "left_semi")
        .groupBy("order_id", "event_id")
        .agg(F.sum("qty").cast("bigint").alias("tickets"))
    )
    payments = t.payments.groupBy("order_id").agg(
        F.max(F.col("status") == SUCCEEDED).alias("paid"),
        F.min(F.coalesce(F.col("status").isin(*VOID), F.lit(False))).alias("cancelled"),
    )
    buyers = t.accounts.select(F.col("user_id").alias("buyer_user_id"), "full_name", "student_id")
    return (
        held.join(t.purchases.select("order_id", "buyer_user_id", "email"), "order_id")
        .join(payments, "order_id", "left")
        .filter(~F.coalesce("cancelled", F.lit(False)))
        .join(buyers, "buyer_user_id", "left")
        .select(
            "event_id",
            "order_id",
            "full_name",
            "student_id",
            "email",
            "tickets",
            F.when(F.col("paid"), "PAID").otherwise("PAY AT DOOR").alias("payment_label"),
        )
    )
