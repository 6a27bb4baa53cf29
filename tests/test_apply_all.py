"""All request feeds applied in one run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.plans.actions import apply_payment_actions
from boxoffice.plans.registration import register_attendees
from boxoffice.plans.revenue import revenue_dashboard
from boxoffice.plans.submissions import create_events
from boxoffice.sources.snapshot import load_feed, load_tables


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_one_run_equals_the_feeds_one_after_another(spark, request, out_dir, name):
    folder = request.getfixturevalue(name)
    before = load_tables(spark, folder)
    feeds = {n: load_feed(spark, folder, n) for n in ("order_actions", "registration_requests", "event_submissions")}
    got = jobs.apply_all_requests(spark, folder, out_dir)

    # Actions first and new events last, so that no request can name a row made by another feed.
    t = before.replace(payments=apply_payment_actions(before, feeds["order_actions"])[0])
    t = register_attendees(t, feeds["registration_requests"]).tables
    t = create_events(t, feeds["event_submissions"]).tables
    want = revenue_dashboard(t).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

    after = load_tables(spark, f"{out_dir}/tables")
    for table, key, feed in (("purchases", "order_id", "order_actions"), ("event_listings", "event_id", "registration_requests")):
        new = getattr(after, table).join(getattr(before, table), key, "left_anti").select(key)
        assert new.count() > 0
        assert new.join(feeds[feed], key, "left_semi").count() == 0
    for feed, outcomes in (("order_actions", "action"), ("registration_requests", "registration"), ("event_submissions", "event")):
        decided = spark.read.parquet(f"{out_dir}/{outcomes}_outcomes.parquet")
        assert decided.count() == feeds[feed].agg(F.countDistinct("request_id")).first()[0]
