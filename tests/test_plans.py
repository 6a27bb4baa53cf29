"""Plan shape: no Python evaluation, no unpartitioned windows, pushed-down filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from boxoffice.__main__ import runnable_jobs
from boxoffice.operators.chain import event_sales
from boxoffice.plans import revenue
from boxoffice.sources.snapshot import load_tables

# Jobs that only read: their returned DataFrame carries the whole plan.
READ_ONLY = [
    "sales_chain", "admin_revenue_report", "org_revenue_report", "dashboard_totals", "revenue_page_rows",
    "org_revenue_page_rows", "pending_page_rows", "featured_events", "event_catalog", "event_titles",
    "event_cards", "order_details", "pending_orders", "org_pending_orders", "order_owner",
    "registration_counts", "first_ticket", "first_membership", "tier_price_drift", "oversold_tiers",
    "payment_amount_mismatches", "ledger_reconciliation", "domain_violations", "check_violations",
    "unique_violations", "orphan_rows", "restricted_deletes", "authorize_order_actions",
    "validate_event_submissions", "approx_registrants_per_event", "load_ticketing_snapshot",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_global_window(spark, sf001, name):
    text = plan_text(runnable_jobs()[name](spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    for window in re.findall(r"Window \[.*", text):
        assert "partitionspec" not in window.lower() or "[]" not in window


def test_org_filter_reaches_the_scan(spark, sf001):
    t = load_tables(spark, sf001)
    text = plan_text(revenue.org_revenue_report(t, 7))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(org_id,7\)", text)


def test_report_reads_only_needed_columns(spark, sf001):
    text = plan_text(event_sales(load_tables(spark, sf001)))
    payments_scan = re.search(r"payments\.parquet\][^\n]*\n(?:.*\n){0,3}?ReadSchema: (struct<[^>]*>)", text)
    assert payments_scan is not None
    assert payments_scan.group(1) == "struct<order_id:bigint,status:string,amount_cents:bigint>"


def test_sales_sort_orders_once(spark, sf001):
    """A task holds every sort of its stage, so lines, purchases and payments share one."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(event_sales(load_tables(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert len(re.findall(r"Arguments: \[order_id#\d+L? ASC", text)) == 1
