"""Events called off after tickets were sold: refunds, closed payments and whom to tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators.chain import PENDING, SUCCEEDED
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

#: What becomes of a cancelled order's payments; other statuses stay.
CANCELLED_STATUS = {SUCCEEDED: "REFUNDED", PENDING: "FAILED"}


def cancelled_orders(t: Tables, event_ids: DataFrame) -> DataFrame:
    """Orders with a line for one of the events, and whether all their lines are for them."""
    tiers = t.ticket_tiers.join(event_ids.select("event_id"), "event_id", "left_semi").select("ticket_id", F.lit(True).alias("off"))
    lines = t.purchase_lines.select("order_id", "ticket_id").join(tiers, "ticket_id", "left")
    off = F.coalesce("off", F.lit(False))
    orders = lines.groupBy("order_id").agg(F.max(off).alias("touched"), F.min(off).alias("whole")).filter("touched")
    return t.purchases.select("order_id", "email").join(orders.drop("touched"), "order_id")


def cancel_events(t: Tables, event_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cancel the events (event_id): the payments table afterwards, and the payments to report.

    An order is cancelled if all its lines are for these events: what was paid
    is refunded and what is unpaid is closed. An order with other lines too
    keeps its payments, for staff to settle, but its buyer is reported."""
    orders = stage(cancelled_orders(t, event_ids))
    payments = t.payments.join(orders, "order_id", "left")
    becomes = F.create_map(*[F.lit(x) for pair in CANCELLED_STATUS.items() for x in pair])
    status = F.when(F.col("whole"), F.coalesce(F.try_element_at(becomes, F.col("status")), F.col("status"))).otherwise(F.col("status"))
    after = payments.select("payment_id", "order_id", "provider", status.alias("status"), "amount_cents", "created_at")
    report = payments.filter(F.col("whole").isNotNull() & F.col("status").isin(*CANCELLED_STATUS)).select(
        "payment_id",
        "order_id",
        "email",
        status.alias("new_status"),
        F.when(status == CANCELLED_STATUS[SUCCEEDED], F.col("amount_cents")).otherwise(F.lit(0)).cast("bigint").alias("refund_cents"),
    )
    return after, report
