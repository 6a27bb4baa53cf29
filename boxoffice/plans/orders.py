"""Order-level views: linked order rows, pending queues, ownership and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.money import money_text
from boxoffice.operators import chain
from boxoffice.operators.relations import pending_payments, scope_to_org
from boxoffice.sources.snapshot import Tables


def newest_first() -> list:
    return [
        F.col("created_at").desc(),
        F.col("order_id").asc(),
        F.col("order_item_id").asc(),
        F.col("payment_id").asc(),
    ]

QUEUE_COLUMNS = [
    "order_id", "order_item_id", "payment_id", "full_name", "student_id", "title",
    "amount_cents", "created_at",
]


def order_details(t: Tables) -> DataFrame:
    """Fully linked order rows of any payment status."""
    return chain.linked_orders(t).select(
        "order_id", "order_item_id", "payment_id", "buyer_user_id", "full_name", "student_id",
        "event_id", "org_id", "title", "status", "amount_cents", "created_at",
    )


def pending_orders(t: Tables) -> DataFrame:
    """Unpaid order rows across all events, newest first."""
    return chain.linked_orders(t, pending_payments(t.payments)).select(*QUEUE_COLUMNS).orderBy(*newest_first())


def org_pending_orders(t: Tables, org_id: int | None) -> DataFrame:
    """Unpaid order rows of one organization's events; null selects nothing."""
    events = scope_to_org(t.event_listings, org_id)
    return (
        chain.linked_orders(t, pending_payments(t.payments), events)
        .select(*QUEUE_COLUMNS)
        .orderBy(*newest_first())
    )


def all_pending_queues(t: Tables) -> DataFrame:
    """Every organization's pending queue at once, tagged with org_id."""
    return chain.linked_orders(t, pending_payments(t.payments)).select("org_id", *QUEUE_COLUMNS)


def pending_page_rows(t: Tables) -> DataFrame:
    """Display rows of the pending-payment queue: who owes what, as money text."""
    return (
        pending_orders(t)
        .select(
            "order_id", "order_item_id", "payment_id", "full_name", "student_id", "title",
            money_text(F.col("amount_cents")).alias("amount_due_text"), "created_at",
        )
        .orderBy(*newest_first())
    )
