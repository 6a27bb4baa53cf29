"""Jobs stop instead of returning part of a result, and new rows never take over old references."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from boxoffice import jobs
from boxoffice.operators.ids import last_id
from boxoffice.plans import catalog, integrity, orders, revenue
from boxoffice.schema import SNAPSHOT_BY_NAME
from boxoffice.sources.jdbc import source_table
from boxoffice.sources.snapshot import load_tables
from boxoffice.streaming import registration as stream_registration
from tests.test_streaming import _model_in_arrival_order, land, split_feed


def test_a_missing_delta_folder_stops_the_load(spark, sf001):
    with pytest.raises(AnalysisException):
        load_tables(spark, sf001, deltas=[f"{sf001}/no-such-folder"])


@pytest.mark.parametrize(
    ("table", "child", "column"),
    [
        ("organizations", "event_listings", "org_id"),
        ("accounts", "purchases", "buyer_user_id"),
        ("event_listings", "ticket_tiers", "event_id"),
        ("ticket_tiers", "purchase_lines", "ticket_id"),
        ("purchases", "payments", "order_id"),
    ],
)
def test_new_ids_start_after_dangling_references(spark, sf001, table, child, column):
    t = load_tables(spark, sf001)
    key = SNAPSHOT_BY_NAME[table].primary_key[0]
    assert last_id(t, table) >= getattr(t, table).agg(F.max(key)).first()[0]
    planted = t.replace(**{child: getattr(t, child).withColumn(column, F.lit(4_000_000_000).cast("long"))})
    assert last_id(planted, table) == 4_000_000_000


def test_files_in_reverse_arrival_order_give_the_same_outcomes(spark, sf001, out_dir):
    feed, chunks = split_feed(sf001, "registration_requests", 3)
    land(feed, "registration_requests", chunks[::-1], 0, 3)
    got = stream_registration.register_attendees_stream(spark, sf001, out_dir, feed_base=feed)
    assert sorted(map(tuple, got.collect())) == _model_in_arrival_order(spark, sf001)


def test_requests_older_than_decided_ones_stop_the_stream(spark, sf001, out_dir):
    feed, chunks = split_feed(sf001, "registration_requests", 2, replays=0)
    land(feed, "registration_requests", chunks[::-1], 0, 1)
    stream_registration.register_attendees_stream(spark, sf001, out_dir, feed_base=feed)
    land(feed, "registration_requests", chunks[::-1], 1, 2)
    with pytest.raises(Exception, match="before requests already decided"):
        stream_registration.register_attendees_stream(spark, sf001, out_dir, feed_base=feed)


def test_deleting_unknown_organizations_removes_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    unknown = t.event_listings.join(t.organizations, "org_id", "left_anti").select("org_id")
    _, removed = integrity.delete_cascade(t, unknown, t.purchases.limit(0).select("order_id"))
    assert removed.count() == 0


def test_delete_events_keeps_every_sold_tier(spark, sf001):
    t = load_tables(spark, sf001)
    remaining, result = integrity.delete_events(t, t.event_listings.select("event_id"))
    rows = {r.event_id: r for r in result.collect()}
    tiers = [(r.ticket_id, r.event_id) for r in t.ticket_tiers.collect()]
    lines = {r.ticket_id for r in t.purchase_lines.collect()}
    sold = {event for ticket, event in tiers if ticket in lines}
    assert set(rows) == {r.event_id for r in t.event_listings.collect()}
    assert all(r.deleted == (i not in sold) for i, r in rows.items())
    assert all(r.tiers_removed == (sum(e == i for _, e in tiers) if r.deleted else 0) for i, r in rows.items())
    assert {r.event_id for r in remaining.event_listings.collect()} == sold & set(rows)
    _, again = integrity.delete_events(remaining, t.event_listings.select("event_id"))
    assert again.where("deleted").count() == 0


def test_lists_come_in_the_order_their_pages_show(spark, sf001):
    t = load_tables(spark, sf001)
    for rows in (catalog.event_catalog(t), catalog.featured_events(t)):
        starts = [r.starts_at for r in rows.collect()]
        assert starts == sorted(starts)
    for rows in (orders.pending_orders(t), orders.pending_page_rows(t), orders.org_pending_orders(t, 1)):
        created = [r.created_at for r in rows.collect()]
        assert created == sorted(created, reverse=True)
    starts = [r.starts_at for r in revenue.org_revenue_report(t, 1).collect()]
    assert starts == sorted(starts, reverse=True)


def test_tables_of_all_organizations_match_the_single_ones(spark, sf001):
    t = load_tables(spark, sf001)
    reports, queues = jobs.org_revenue_dashboards(spark, sf001).collect(), jobs.pending_queue_by_org(spark, sf001).collect()
    for org in (1, 2, 3):
        assert sorted(tuple(r)[1:] for r in reports if r.org_id == org) == sorted(map(tuple, revenue.org_revenue_report(t, org).collect()))
        own = {(r.order_item_id, r.payment_id) for r in queues if r.org_id == org}
        assert own == {(r.order_item_id, r.payment_id) for r in orders.org_pending_orders(t, org).collect()}


def test_full_report_reads_purchase_lines_once(spark, sf001):
    plan = revenue.admin_revenue_report(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "ReadSchema" in line and "qty:bigint" in line]
    assert len(scans) == 1


def test_operational_table_names():
    assert [source_table(SNAPSHOT_BY_NAME[n]) for n in ("accounts", "purchase_lines", "payments")] == ["users", "order_items", "payments"]
