"""Joins and aggregates over the sales chain event → tier → line → order → payment.

The reports are defined over the outer-joined chain, in which a line
appears once per payment of its order and a payment once per line.
Materializing that fan-out is wasteful and, with a few events drawing a
large share of purchases, skewed.  The report operators here compute the
same sums from pre-aggregated pieces instead: payments are summed over
their order, lines per tier and tiers per event, so each join sees at most one
row per key on its smaller side and the hot keys are absorbed by
map-side partial aggregation.  :func:`sales_chain` still materializes the
full chain for consumers that need the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.sources.snapshot import Tables

SUCCEEDED = "SUCCEEDED"
PENDING = "PENDING"


def line_sales(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """What each line contributes to its tier's realized sales.

    A line whose order is missing or has no payment keeps one chain row
    with no payment (sold, no revenue).  Otherwise it keeps one row per
    successful payment: its quantity counts that many times and every
    successful payment's amount counts once for this line.
    """
    purchases, payments = t.purchases, t.payments
    if lines is None:
        lines = t.purchase_lines
    else:
        # Only the chosen lines' orders matter: keep purchases and payments of
        # those orders before aggregating, so a report for a few events does
        # not reduce every payment of the platform.
        chosen = lines.select("order_id").dropna().distinct()
        purchases = purchases.join(chosen, "order_id", "left_semi")
        payments = payments.join(chosen, "order_id", "left_semi")
    # Lines, purchases and payments are sorted by order once, all together: joins would
    # sort each side by itself, and a task holds all the sorts of its stage in memory.
    ok = F.col("status") == SUCCEEDED
    parts = [
        lines.select("order_id", "ticket_id", "qty", F.lit("line").alias("part")),
        purchases.select("order_id", F.lit("purchase").alias("part")).dropna(),
        payments.select(
            "order_id", F.when(ok, F.lit("paid")).otherwise(F.lit("unpaid")).alias("part"),
            F.when(ok, F.col("amount_cents")).alias("cents"),
        ).dropna(subset=["order_id"]),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    order = Window.partitionBy("order_id")
    sums = {
        "n_purchases": F.count(F.when(F.col("part") == "purchase", 1)),
        "n_payments": F.count(F.when(F.col("part").isin("paid", "unpaid"), 1)),
        "n_succeeded": F.count(F.when(F.col("part") == "paid", 1)),
        "succeeded_cents": F.sum("cents"),
    }
    known = rows.withColumns({name: total.over(order) for name, total in sums.items()}).filter("part = 'line'")
    paid = (F.col("n_purchases") > 0) & (F.col("n_payments") > 0)
    # A purchase stored more than once counts its lines as often.
    times = F.greatest("n_purchases", F.lit(1))
    return known.select(
        "ticket_id",
        (times * F.when(paid, F.col("n_succeeded")).otherwise(F.lit(1))).alias("kept_rows"),
        (times * F.when(paid, F.col("qty") * F.col("n_succeeded")).otherwise(F.col("qty"))).alias("sold_qty"),
        (times * F.when(paid, F.col("succeeded_cents"))).alias("gross_cents"),
    )


def _rollup(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("kept_rows").alias("kept_rows"),
        F.sum("sold_qty").alias("sold_qty"),
        F.sum("gross_cents").alias("gross_cents"),
    )


def event_sales(t: Tables, events: DataFrame | None = None) -> DataFrame:
    """Per event: tickets sold and gross successful cents over the chain.

    Only events that keep at least one chain row after the status filter
    are returned; an event without tiers, or with a tier nobody bought,
    keeps an all-null row and reports zeros.  Columns: event_id, org_id,
    title, starts_at, tickets_sold, gross_cents.
    """
    events = t.event_listings if events is None else events
    tiers = t.ticket_tiers.select("ticket_id", "event_id")
    lines = None
    if events is not t.event_listings:
        # Restrict the large tables to the chosen events before joining.
        tiers = tiers.join(events.select("event_id"), "event_id", "left_semi")
        lines = t.purchase_lines.join(tiers.select("ticket_id"), "ticket_id", "left_semi")
    per_tier = _rollup(line_sales(t, lines), "ticket_id")
    tier_rows = tiers.join(per_tier, "ticket_id", "left").select(
        "event_id",
        # A tier without lines keeps one row with the line side null.
        F.when(F.col("kept_rows").isNull(), F.lit(1)).otherwise(F.col("kept_rows")).alias("kept_rows"),
        "sold_qty",
        "gross_cents",
    )
    per_event = _rollup(tier_rows, "event_id")
    return (
        events.select("event_id", "org_id", "title", "starts_at")
        .join(per_event, "event_id", "left")
        # An event without tiers keeps one row with the tier side null.
        .filter(F.col("kept_rows").isNull() | (F.col("kept_rows") > 0))
        .select(
            "event_id",
            "org_id",
            "title",
            "starts_at",
            F.coalesce(F.col("sold_qty"), F.lit(0)).cast("bigint").alias("tickets_sold"),
            F.col("gross_cents").cast("bigint").alias("gross_cents"),
        )
    )


def sales_chain(t: Tables) -> DataFrame:
    """The outer-joined chain, one row per event/tier/line/order/payment combination.

    Lines, orders and payments are joined on order_id (one co-partitioned
    stage); the result meets tiers and events on ticket_id.  Tiers without
    lines and events without tiers are added as rows with the missing
    parts null.
    """
    orders = t.purchases.select("order_id", "buyer_user_id").join(
        t.payments.select(
            "order_id", "payment_id", "status", "amount_cents"
        ),
        "order_id",
        "left",
    )
    line_rows = t.purchase_lines.select(
        "order_item_id", F.col("order_id").alias("line_order_id"), "ticket_id", "qty", "unit_price_cents"
    ).join(orders, F.col("line_order_id") == F.col("order_id"), "left")
    tiers = t.ticket_tiers.select("ticket_id", "event_id").join(
        t.event_listings.select("event_id", "org_id"), "event_id"
    )
    cols = [
        "event_id", "org_id", "ticket_id", "order_item_id", "qty", "unit_price_cents",
        "order_id", "buyer_user_id", "payment_id", "status", "amount_cents",
    ]
    with_lines = line_rows.join(tiers, "ticket_id").select(*cols)
    sold_tiers = t.purchase_lines.select("ticket_id").distinct()
    bare_tiers = tiers.join(sold_tiers, "ticket_id", "left_anti")
    bare_events = t.event_listings.select("event_id", "org_id").join(
        t.ticket_tiers.select("event_id"), "event_id", "left_anti"
    )

    def pad(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(
            "string" if c == "status" else "bigint").alias(c) for c in cols])

    return with_lines.unionByName(pad(bare_tiers)).unionByName(pad(bare_events))


def realized_sales(chain: DataFrame) -> DataFrame:
    """Chain rows that count as sold: a successful payment, or no payment at all."""
    return chain.filter((F.col("status") == SUCCEEDED) | F.col("payment_id").isNull())


def tier_events(t: Tables, events: DataFrame | None = None) -> DataFrame:
    """Tiers whose event exists (among ``events``), with the event's org_id and title."""
    events = t.event_listings if events is None else events
    return t.ticket_tiers.select("ticket_id", "event_id").join(
        events.select("event_id", "org_id", "title"), "event_id"
    )


def linked_orders(t: Tables, payments: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """Orders with buyer, line, tier, event and payment, every link required.

    Orders, lines and payments meet on order_id in one co-partitioned
    stage before the buyer and the tier/event dimension are attached.
    With ``events``, lines are first cut to those events' tiers.
    """
    payments = t.payments if payments is None else payments
    tiers = tier_events(t, events)
    lines = t.purchase_lines.select("order_id", "order_item_id", "ticket_id")
    if events is not None:
        lines = lines.join(tiers.select("ticket_id"), "ticket_id", "left_semi")
    by_order = (
        t.purchases.select("order_id", "buyer_user_id", "created_at")
        .join(lines, "order_id")
        .join(payments.select("order_id", "payment_id", "status", "amount_cents"), "order_id")
    )
    buyers = t.accounts.select(
        F.col("user_id").alias("buyer_user_id"), "full_name", "student_id"
    )
    return by_order.join(buyers, "buyer_user_id").join(tiers, "ticket_id")


def registrations(t: Tables) -> DataFrame:
    """Which buyer holds which event: one row per line with a known buyer."""
    return (
        t.purchase_lines.select("order_id", "ticket_id", "qty")
        .join(
            t.purchases.filter(F.col("buyer_user_id").isNotNull()).select("order_id", "buyer_user_id"),
            "order_id",
        )
        .join(t.ticket_tiers.select("ticket_id", "event_id"), "ticket_id")
    )


def registration_counts(t: Tables) -> DataFrame:
    """Lines (not quantity) and quantity per buyer and event."""
    return registrations(t).groupBy("buyer_user_id", "event_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")
    )


def order_owner(t: Tables) -> DataFrame:
    """Owning organization of each order, through its lowest reachable line."""
    lines = t.purchase_lines.select("order_id", "order_item_id", "ticket_id").join(
        t.purchases.select("order_id"), "order_id", "left_semi"
    )
    first = (
        lines.join(tier_events(t).select("ticket_id", "org_id"), "ticket_id")
        .groupBy("order_id")
        .agg(F.min(F.struct("order_item_id", "org_id")).alias("first"))
    )
    return first.select(
        "order_id",
        F.col("first.order_item_id").alias("first_item_id"),
        F.col("first.org_id").alias("owner_org_id"),
    )


def min_ticket_price(t: Tables) -> DataFrame:
    """Cheapest tier price per event that has tiers."""
    return t.ticket_tiers.groupBy("event_id").agg(F.min("price_cents").alias("price_cents"))


def first_ticket(t: Tables) -> DataFrame:
    """The tier a registration sells: the event's lowest ticket_id."""
    first = t.ticket_tiers.groupBy("event_id").agg(
        F.min(F.struct("ticket_id", "name", "price_cents")).alias("first")
    )
    return first.select(
        "event_id",
        F.col("first.ticket_id").alias("ticket_id"),
        F.col("first.name").alias("name"),
        F.col("first.price_cents").alias("price_cents"),
    )


def first_membership(t: Tables) -> DataFrame:
    """Each member's membership with the lowest org_id, whatever the role."""
    first = t.org_members.groupBy("user_id").agg(F.min(F.struct("org_id", "role")).alias("first"))
    return first.select(
        "user_id", F.col("first.org_id").alias("org_id"), F.col("first.role").alias("role")
    )
