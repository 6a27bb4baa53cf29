"""End to end on a tiny made-up snapshot: register, report, pay, cancel, register again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxoffice.plans import actions, catalog, orders, registration, revenue
from boxoffice.schema import ORDER_ACTIONS, REGISTRATION_REQUESTS, SNAPSHOT
from boxoffice.sources.snapshot import Tables

AS_OF = dt.datetime(2024, 9, 1, 12, 0)


def _seed(spark) -> Tables:
    # Made-up seed: two students and an admin, one organization, one event with one tier.
    rows = {s.name: [] for s in SNAPSHOT}
    rows["accounts"] = [
        (1, "Ana Ruiz", "ana@example.edu", None, None, None),
        (2, "Ben Ode", "ben@example.edu", None, None, None),
        (3, "Site Admin", "admin@example.edu", None, "opaque", True),
    ]
    rows["organizations"] = [(1, "Robotics Club")]
    start = AS_OF + dt.timedelta(days=7)
    rows["event_listings"] = [(1, 1, "Robot Demo Day", None, "Lab 1", start, start + dt.timedelta(hours=2), 200, True, AS_OF)]
    rows["ticket_tiers"] = [(1, 1, "General Admission", 1500, 150)]
    return Tables(**{s.name: spark.createDataFrame(rows[s.name], s.struct) for s in SNAPSHOT})


def _report(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _act(spark, t, request_id, action):
    feed = spark.createDataFrame([(request_id, AS_OF, True, None, 1, action)], ORDER_ACTIONS.struct)
    payments, outcomes = actions.apply_payment_actions(t, feed)
    return t.replace(payments=payments), outcomes.first().outcome


def test_seed_lifecycle(spark):
    t = _seed(spark)
    assert _report(catalog.featured_events(t), "event_id", "price_cents") == [(1, 1500)]
    assert _report(revenue.org_revenue_report(t, 1), "tickets_sold", "revenue_cents") == [(0, 0)]
    assert _report(revenue.admin_revenue_report(t), "tickets_sold", "revenue_cents") == [(0, 0)]
    assert orders.pending_orders(t).count() == 0

    # A new student registers and pays at the door.
    request = (10, AS_OF, AS_OF, 1, "Cara Lin", "cara@example.edu", "000123456", "cash")
    done = registration.register_attendees(t, spark.createDataFrame([request], REGISTRATION_REQUESTS.struct))
    out = registration.outcomes_of(done.decisions).first()
    assert (out.outcome, out.is_new_user, out.payment_status, out.price_cents) == ("ACCEPTED", True, "PENDING", 1500)
    t = done.tables
    assert [r.platform_fee_cents for r in t.fee_ledger.collect()] == [105]
    # An event whose only payment is pending leaves both reports.
    assert revenue.org_revenue_report(t, 1).count() == 0
    assert revenue.admin_revenue_report(t).count() == 0
    assert _report(orders.pending_orders(t), "order_id", "full_name", "amount_cents") == [(1, "Cara Lin", 1500)]

    t, outcome = _act(spark, t, 20, "pay")
    assert outcome == "AUTHORIZED"
    assert _report(revenue.org_revenue_report(t, 1), "tickets_sold", "revenue_cents") == [(1, 1395)]
    assert _report(revenue.admin_revenue_report(t), "tickets_sold", "revenue_cents") == [(1, 105)]
    assert orders.pending_orders(t).count() == 0

    # Cancelling fails the payment; the cancelled order still blocks a second registration.
    t, _ = _act(spark, t, 21, "cancel")
    assert [r.status for r in t.payments.collect()] == ["FAILED"]
    again = (11, AS_OF, AS_OF, 1, "Cara Lin", "cara@example.edu", "000123456", "card")
    second = registration.register_attendees(t, spark.createDataFrame([again], REGISTRATION_REQUESTS.struct))
    assert registration.outcomes_of(second.decisions).first().outcome == "ALREADY_REGISTERED"
    # Other action texts change nothing.
    t2, outcome = _act(spark, t, 22, "refund")
    assert outcome == "NO_OP"
    assert [r.status for r in t2.payments.collect()] == ["FAILED"]


def test_organization_zero_authorizes_nobody(spark):
    # Made-up rows: the event belongs to organization 0, which stands for none.
    t = _seed(spark)
    t = t.replace(event_listings=t.event_listings.withColumn("org_id", F.lit(0).cast("bigint")))
    request = (10, AS_OF, AS_OF, 1, "Cara Lin", "cara@example.edu", "000123456", "cash")
    t = registration.register_attendees(t, spark.createDataFrame([request], REGISTRATION_REQUESTS.struct)).tables
    feed = [(1, AS_OF, False, 0, 1, "pay"), (2, AS_OF, None, None, 1, "pay"), (3, AS_OF, True, 0, 1, "refund")]
    payments, outcomes = actions.apply_payment_actions(t, spark.createDataFrame(feed, ORDER_ACTIONS.struct))
    assert {r.request_id: r.outcome for r in outcomes.collect()} == {1: "UNAUTHORIZED", 2: "UNAUTHORIZED", 3: "NO_OP"}
    assert [r.status for r in payments.collect()] == ["PENDING"]
