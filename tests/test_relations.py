"""Shared operators: inserts with defaults, lookups, and the realized-sales view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxoffice.operators.chain import event_sales, realized_sales, sales_chain
from boxoffice.operators.relations import append_rows, holds_event, lookup_events, payment_route, scope_to_org
from boxoffice.schema import EVENT_LISTINGS, ORG_MEMBERS, REGISTRATION_REQUESTS
from boxoffice.sources.snapshot import load_tables
from tests.oracle import rows_of_spark, same_rows


def test_defaults_fill_omitted_columns_not_explicit_nulls(spark):
    members = spark.createDataFrame([], ORG_MEMBERS.struct)
    new = spark.createDataFrame([(1, 10)], "org_id bigint, user_id bigint")
    assert [tuple(r) for r in append_rows(members, "org_members", new).collect()] == [(1, 10, "MEMBER")]
    explicit = spark.createDataFrame([(1, 11, None)], "org_id bigint, user_id bigint, role string")
    assert [tuple(r) for r in append_rows(members, "org_members", explicit).collect()] == [(1, 11, None)]

    at = dt.datetime(2024, 5, 1, 9, 30)
    events = spark.createDataFrame([], EVENT_LISTINGS.struct)
    row = spark.createDataFrame(
        [(5, 1, "Talk", at, at)], "event_id bigint, org_id bigint, title string, starts_at timestamp_ntz, ends_at timestamp_ntz"
    )
    got = append_rows(events, "event_listings", row, at).first()
    assert (got.is_published, got.created_at, got.description, got.capacity) == (False, at, None, None)


def test_realized_chain_rows_sum_to_event_sales(spark, sf001):
    t = load_tables(spark, sf001)
    from_chain = (
        realized_sales(sales_chain(t))
        .groupBy("event_id")
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0)).alias("tickets_sold"),
            F.sum("amount_cents").alias("gross_cents"),
        )
    )
    pre_aggregated = event_sales(t).select("event_id", "tickets_sold", "gross_cents")
    assert same_rows(rows_of_spark(from_chain), rows_of_spark(pre_aggregated))


def test_lookups_flag_every_request(spark, sf001):
    t = load_tables(spark, sf001)
    at = dt.datetime(2024, 1, 1)
    # Made-up requests: one for a known event, one for an unknown one, one without event.
    known = t.event_listings.select("event_id").first().event_id
    reqs = spark.createDataFrame(
        [(1, at, at, known, "A", "a@x", "1", None), (2, at, at, -5, "B", "b@x", "2", None),
         (3, at, at, None, "C", "c@x", "3", None)],
        REGISTRATION_REQUESTS.struct,
    )
    found = {r.request_id: r.event_found for r in lookup_events(t, reqs).collect()}
    assert found == {1: True, 2: False, 3: False}
    holder = (
        t.purchase_lines.join(t.purchases, "order_id").join(t.ticket_tiers, "ticket_id")
        .filter(F.col("buyer_user_id").isNotNull()).select(F.col("buyer_user_id").alias("user_id"), "event_id").first()
    )
    pairs = spark.createDataFrame([(1, holder.user_id, holder.event_id), (2, -1, holder.event_id)], "request_id bigint, user_id bigint, event_id bigint")
    assert {r.user_id: r.holds_event for r in holds_event(t, pairs).collect()} == {holder.user_id: True, -1: False}


def test_routes_and_scopes(spark, sf001):
    methods = spark.createDataFrame([("cash",), ("Cash",), ("cash ",), (None,), ("card",)], "m string")
    provider, status = payment_route(F.col("m"))
    got = [tuple(r) for r in methods.select("m", provider, status).collect()]
    assert got == [
        ("cash", "cash", "PENDING"), ("Cash", "credit_card", "SUCCEEDED"), ("cash ", "credit_card", "SUCCEEDED"),
        (None, "credit_card", "SUCCEEDED"), ("card", "credit_card", "SUCCEEDED"),
    ]
    events = load_tables(spark, sf001).event_listings
    assert scope_to_org(events, None).count() == 0
    assert scope_to_org(events, 1).count() == events.filter("org_id = 1").count()
