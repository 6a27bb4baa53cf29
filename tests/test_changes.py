"""Jobs that change tables: written outputs are whole and consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.plans import integrity
from boxoffice.schema import SNAPSHOT_BY_NAME
from boxoffice.sources.snapshot import load_tables, table_path
from tests.oracle import rows_of_spark, same_rows


def _read(spark, folder, name):
    return spark.read.parquet(table_path(folder, name))


def test_delete_cascade_removes_exactly_the_reported_rows(spark, sf001, out_dir):
    t = load_tables(spark, sf001)
    orgs = t.organizations.filter(F.col("org_id").between(2, 20)).select("org_id")
    orders = t.purchases.filter(F.col("order_id") % 1000 == 7).select("order_id")
    removed = jobs.delete_cascade(spark, sf001, orgs, orders, out_dir=out_dir)
    removed_keys = {(r.table_name, r.row_key) for r in removed.collect()}
    blocked = {(r.table_name, r.row_key) for r in integrity.restricted_deletes(t).collect()}
    assert not any(name == "organizations" and (name, key) in blocked for name, key in removed_keys)
    for name, df in t.items():
        spec_key = integrity.row_key(SNAPSHOT_BY_NAME[name])
        before = {r.k for r in df.select(spec_key.alias("k")).collect()}
        after = {r.k for r in _read(spark, f"{out_dir}/tables", name).select(spec_key.alias("k")).collect()}
        assert before - after == {key for table, key in removed_keys if table == name}
    assert _read(spark, f"{out_dir}/tables", "accounts").count() == t.accounts.count()


def test_delete_users_clears_buyers_and_keeps_orders(spark, sf001, out_dir):
    t = load_tables(spark, sf001)
    users = t.accounts.filter(F.col("user_id") % 1000 == 3).select("user_id")
    changes = jobs.delete_users(spark, sf001, users, out_dir=out_dir)
    gone = {r.user_id for r in users.collect()}
    purchases = _read(spark, f"{out_dir}/tables", "purchases")
    assert purchases.count() == t.purchases.count()
    assert purchases.filter(F.col("buyer_user_id").isin(list(gone) or [-1])).count() == 0
    cleared = {int(r.row_key) for r in changes.filter("change = 'buyer_cleared'").collect()}
    expected = {r.order_id for r in t.purchases.filter(F.col("buyer_user_id").isin(list(gone) or [-1])).collect()}
    assert cleared == expected
    kept_emails = purchases.filter(F.col("order_id").isin(list(cleared) or [-1])).select("order_id", "email")
    original = t.purchases.filter(F.col("order_id").isin(list(cleared) or [-1])).select("order_id", "email")
    assert same_rows(rows_of_spark(kept_emails), rows_of_spark(original))


def test_clean_split_partitions_every_table(spark, odd, out_dir):
    quarantined = jobs.clean_snapshot(spark, odd, out_dir=out_dir)
    t = load_tables(spark, odd)
    assert quarantined.count() > 0
    for name, df in t.items():
        clean = _read(spark, f"{out_dir}/clean", name)
        bad = _read(spark, f"{out_dir}/quarantine", name)
        assert clean.count() + bad.count() == df.count()
        assert bad.filter(F.size("reasons") == 0).count() == 0
        assert clean.columns == df.columns


def test_revenue_dashboard_writes_every_output(spark, sf001, out_dir):
    totals = jobs.revenue_dashboard(spark, sf001, out_dir=out_dir)
    t = load_tables(spark, sf001)
    assert totals.count() == t.organizations.count() + 1
    admin = _read(spark, out_dir, "admin_report")
    assert same_rows(rows_of_spark(admin), rows_of_spark(jobs.admin_revenue_report(spark, sf001)))
    org1 = _read(spark, out_dir, "org_reports").filter("org_id = 1").drop("org_id")
    assert same_rows(rows_of_spark(org1), rows_of_spark(jobs.org_revenue_report(spark, sf001)))
    queue1 = _read(spark, out_dir, "org_pending_queues").filter("org_id = 1").drop("org_id")
    assert same_rows(rows_of_spark(queue1), rows_of_spark(jobs.org_pending_orders(spark, sf001)))
    everyone = _read(spark, out_dir, "admin_pending_queue")
    assert same_rows(rows_of_spark(everyone), rows_of_spark(jobs.pending_orders(spark, sf001)))


def test_delta_layout_reads_back_as_the_full_table_set(spark, sf001):
    import tempfile

    full_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    delta_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.register_attendees(spark, sf001, out_dir=full_dir, layout="full")
    jobs.register_attendees(spark, sf001, out_dir=delta_dir, layout="delta")
    combined = load_tables(spark, sf001, deltas=[f"{delta_dir}/appended"])
    for name in ("accounts", "purchases", "purchase_lines", "payments", "fee_ledger"):
        whole = _read(spark, f"{full_dir}/tables", name)
        assert same_rows(rows_of_spark(getattr(combined, name)), rows_of_spark(whole)), name
    # Tables the job did not change come from the base alone.
    assert combined.event_listings.count() == load_tables(spark, sf001).event_listings.count()
