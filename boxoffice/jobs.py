"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads ``<base>/<table>.parquet`` under the declared schemas and
returns a DataFrame.  Jobs that change tables write into a fresh folder
(``out_dir``, else a new folder under ``boxoffice.output.dir`` or the
shared ``spark.checkpoint.dir``): the changed tables in full, or with
``layout="delta"`` only their new rows.  They return a result read back
from that folder.  Parameters such as the reported organization default
to the values used by the revenue pages (organization 1, a non-admin).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import chain
from boxoffice.plans import (
    actions,
    audiences,
    audits,
    cancelling,
    catalog,
    doors,
    feeds,
    history,
    integrity,
    merging,
    near_emails,
    onboarding,
    orders,
    principals,
    registration,
    revenue,
    search,
    seating,
    statistics,
    submissions,
    venues,
)
from boxoffice.schema import SNAPSHOT
from boxoffice.sources.sink import materialize, new_output_dir, stage, write_table, write_tables
from boxoffice.sources.snapshot import Tables, load_feed, load_tables, snapshot_row_counts, table_path
from boxoffice.streaming import actions as stream_actions
from boxoffice.streaming import counts as stream_counts
from boxoffice.streaming import registration as stream_registration
from boxoffice.streaming import sign_ins as stream_sign_ins

DEFAULT_ORG_ID = 1


def load_ticketing_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Typed scan of the nine tables; one row per table with its row count."""
    return snapshot_row_counts(load_tables(spark, base))


def sales_chain(spark: SparkSession, base: str) -> DataFrame:
    return chain.sales_chain(load_tables(spark, base))


def admin_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    return revenue.admin_revenue_report(load_tables(spark, base))


def org_revenue_report(spark: SparkSession, base: str, org_id: int | None = DEFAULT_ORG_ID) -> DataFrame:
    return revenue.org_revenue_report(load_tables(spark, base), org_id)


def dashboard_totals(
    spark: SparkSession, base: str, is_admin: bool | None = False, org_id: int | None = DEFAULT_ORG_ID
) -> DataFrame:
    return revenue.dashboard_totals(load_tables(spark, base), is_admin, org_id)


def revenue_page_rows(spark: SparkSession, base: str) -> DataFrame:
    return revenue.revenue_page_rows(load_tables(spark, base))


def org_revenue_page_rows(spark: SparkSession, base: str, org_id: int | None = DEFAULT_ORG_ID) -> DataFrame:
    return revenue.org_revenue_page_rows(load_tables(spark, base), org_id)


def pending_page_rows(spark: SparkSession, base: str) -> DataFrame:
    return orders.pending_page_rows(load_tables(spark, base))


def revenue_dashboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every organization's dashboard and the admin dashboard in one run.

    Per-event sales are computed once and stored; the tagged organization
    reports, the admin report, the pending queues and the totals are all
    derived from stored tables."""
    t = load_tables(spark, base)
    out = new_output_dir(spark, "revenue_dashboard", out_dir)
    sales = materialize(spark, chain.event_sales(t), out, "event_sales")
    org_reports = materialize(spark, revenue.all_org_reports(t, sales), out, "org_reports")
    admin_report = materialize(spark, revenue.admin_report_rows(t, sales), out, "admin_report")
    queues = materialize(spark, orders.all_pending_queues(t), out, "org_pending_queues")
    write_table(queues.drop("org_id"), out, "admin_pending_queue")
    return materialize(spark, revenue.dashboards_from_reports(t, org_reports, admin_report), out, "totals")


def org_revenue_dashboards(spark: SparkSession, base: str) -> DataFrame:
    """Revenue report rows of every organization, tagged with org_id."""
    t = load_tables(spark, base)
    known = t.organizations.select("org_id")
    return revenue.all_org_reports(t).join(known, "org_id", "left_semi").select(
        "org_id", "event_id", "title", "starts_at", "tickets_sold", "revenue_cents"
    )


def pending_queue_by_org(spark: SparkSession, base: str) -> DataFrame:
    """Unpaid orders of every organization's events, tagged with org_id."""
    t = load_tables(spark, base)
    known = t.organizations.select("org_id")
    return orders.all_pending_queues(t).join(known, "org_id", "left_semi").select(
        "org_id", "order_id", "order_item_id", "payment_id", "full_name", "student_id", "title", "amount_cents", "created_at"
    )


def featured_events(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    return catalog.featured_events(load_tables(spark, base), k)


def event_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.event_catalog(load_tables(spark, base))


def event_titles(spark: SparkSession, base: str) -> DataFrame:
    return catalog.event_titles(load_tables(spark, base))


def event_cards(spark: SparkSession, base: str) -> DataFrame:
    return catalog.event_cards(load_tables(spark, base))


def order_details(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_details(load_tables(spark, base))


def pending_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.pending_orders(load_tables(spark, base))


def org_pending_orders(spark: SparkSession, base: str, org_id: int | None = DEFAULT_ORG_ID) -> DataFrame:
    return orders.org_pending_orders(load_tables(spark, base), org_id)


def order_owner(spark: SparkSession, base: str) -> DataFrame:
    return chain.order_owner(load_tables(spark, base))


def registration_counts(spark: SparkSession, base: str) -> DataFrame:
    return chain.registration_counts(load_tables(spark, base))


def first_ticket(spark: SparkSession, base: str) -> DataFrame:
    return chain.first_ticket(load_tables(spark, base))


def first_membership(spark: SparkSession, base: str) -> DataFrame:
    return chain.first_membership(load_tables(spark, base))


def tier_price_drift(spark: SparkSession, base: str) -> DataFrame:
    return audits.tier_price_drift(load_tables(spark, base))


def oversold_tiers(spark: SparkSession, base: str) -> DataFrame:
    return audits.oversold_tiers(load_tables(spark, base))


def payment_amount_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return audits.payment_amount_mismatches(load_tables(spark, base))


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return audits.ledger_reconciliation(load_tables(spark, base))


def domain_violations(spark: SparkSession, base: str) -> DataFrame:
    return integrity.domain_violations(load_tables(spark, base))


def check_violations(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_violations(load_tables(spark, base))


def unique_violations(spark: SparkSession, base: str) -> DataFrame:
    return integrity.unique_violations(load_tables(spark, base))


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    return integrity.orphan_rows(load_tables(spark, base))


def restricted_deletes(spark: SparkSession, base: str) -> DataFrame:
    return integrity.restricted_deletes(load_tables(spark, base))


def delete_cascade(
    spark: SparkSession, base: str, org_ids: DataFrame, order_ids: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete the organizations in ``org_ids`` (unless sold lines block them)
    and the orders in ``order_ids`` with all dependents; write the remaining
    nine tables and return one row per removed row."""
    t = load_tables(spark, base)
    remaining, removed = integrity.delete_cascade(t, org_ids, order_ids)
    out = new_output_dir(spark, "delete_cascade", out_dir)
    write_tables(remaining, f"{out}/tables")
    return materialize(spark, removed, out, "removed_rows")


def delete_events(spark: SparkSession, base: str, event_ids: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Delete the events in ``event_ids`` (by default all unpublished ones) with
    their tiers, unless tickets were sold; write the remaining events and
    tiers and return one row per event asked for."""
    t = load_tables(spark, base)
    if event_ids is None:
        event_ids = t.event_listings.filter(~F.col("is_published")).select("event_id")
    remaining, result = integrity.delete_events(t, event_ids)
    out = new_output_dir(spark, "delete_events", out_dir)
    write_tables(remaining, f"{out}/tables", only=["event_listings", "ticket_tiers"])
    return materialize(spark, result, out, "events")


def delete_users(spark: SparkSession, base: str, user_ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Erase the accounts in ``user_ids``; write accounts, memberships and
    purchases after the change and return one row per change."""
    t = load_tables(spark, base)
    remaining, changes = integrity.delete_users(t, user_ids)
    out = new_output_dir(spark, "delete_users", out_dir)
    write_tables(remaining, f"{out}/tables", only=["accounts", "org_members", "purchases"])
    return materialize(spark, changes, out, "changes")


def clean_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split every table into clean rows and a quarantine with all reasons."""
    t = load_tables(spark, base)
    out = new_output_dir(spark, "clean_snapshot", out_dir)
    keys = []
    for spec in SNAPSHOT:
        annotated = stage(integrity.annotate(t, spec))
        write_table(annotated.filter(F.size("reasons") == 0).drop("reasons"), f"{out}/clean", spec.name)
        write_table(annotated.filter(F.size("reasons") > 0), f"{out}/quarantine", spec.name)
        keys.append(
            integrity.quarantine_keys(spark.read.parquet(table_path(f"{out}/quarantine", spec.name)), spec)
        )
    result = keys[0]
    for k in keys[1:]:
        result = result.unionByName(k)
    return result


def authorize_order_actions(spark: SparkSession, base: str) -> DataFrame:
    t = load_tables(spark, base)
    return actions.authorize_order_actions(t, load_feed(spark, base, "order_actions")).drop("action")


def apply_payment_actions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the order-actions feed; write outcomes and the new payments table."""
    t = load_tables(spark, base)
    payments, outcomes = actions.apply_payment_actions(t, load_feed(spark, base, "order_actions"))
    out = new_output_dir(spark, "apply_payment_actions", out_dir)
    write_table(outcomes, out, "action_outcomes")
    return materialize(spark, payments, f"{out}/tables", "payments")


def validate_event_submissions(spark: SparkSession, base: str) -> DataFrame:
    return submissions.validate_event_submissions(load_feed(spark, base, "event_submissions"))


def create_events(spark: SparkSession, base: str, out_dir: str | None = None, layout: str = "full") -> DataFrame:
    """Apply the event-submission feed; write the grown event and tier tables."""
    t = load_tables(spark, base)
    made = submissions.create_events(t, load_feed(spark, base, "event_submissions"))
    out = new_output_dir(spark, "create_events", out_dir)
    write_changes(made.tables, made.appended, out, layout)
    return materialize(spark, made.outcomes, out, "outcomes")


def insert_by_lookup(
    spark: SparkSession,
    base: str,
    titles: DataFrame,
    name: str,
    price_cents: int,
    qty_total: int,
    out_dir: str | None = None,
) -> DataFrame:
    """Add tier ``name`` to every event whose title matches one of ``titles``."""
    t = load_tables(spark, base)
    new_tiers = submissions.insert_by_lookup(t, titles, name, price_cents, qty_total)
    out = new_output_dir(spark, "insert_by_lookup", out_dir)
    added = materialize(spark, new_tiers, out, "new_tiers")
    write_table(t.ticket_tiers.unionByName(added), f"{out}/tables", "ticket_tiers")
    return added


def ingest_request_feeds(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = new_output_dir(spark, "ingest_request_feeds", out_dir)
    return feeds.ingest_request_feeds(spark, base, out)


def approx_registrants_per_event(spark: SparkSession, base: str) -> DataFrame:
    return feeds.approx_registrants_per_event(load_feed(spark, base, "registration_requests"))


def onboard_organizations(
    spark: SparkSession, base: str, requests: DataFrame, out_dir: str | None = None, layout: str = "full"
) -> DataFrame:
    """Apply organizer sign-ups (request_id, org_name, email, password_hash)."""
    t = load_tables(spark, base)
    done = onboarding.onboard_organizations(t, requests)
    out = new_output_dir(spark, "onboard_organizations", out_dir)
    write_changes(done.tables, done.appended, out, layout)
    return materialize(spark, done.outcomes, out, "outcomes")


def resolve_principals(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Resolve sign-in requests (request_id, email) to principals."""
    return principals.resolve_principals(load_tables(spark, base), requests)


def sign_in_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Check every sign-in attempt: who signs in, acting for whom, or why not."""
    return principals.sign_in_attempts(load_tables(spark, base), load_feed(spark, base, "sign_in_requests"))


def door_lists(spark: SparkSession, base: str) -> DataFrame:
    """Admission list of every event, with who still has to pay."""
    return doors.door_lists(load_tables(spark, base))


def merge_duplicate_accounts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts of one person; write accounts, memberships and purchases
    after the merge and return one row per account merged away."""
    remaining, changes = merging.merge_duplicate_accounts(load_tables(spark, base))
    out = new_output_dir(spark, "merge_duplicate_accounts", out_dir)
    write_tables(remaining, f"{out}/tables", only=["accounts", "org_members", "purchases"])
    return materialize(spark, changes, out, "merged_accounts")


def resolve_students(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Get or create accounts for the registration feed's student ids."""
    t = load_tables(spark, base)
    outcomes, created = registration.resolve_students(t, load_feed(spark, base, "registration_requests"))
    out = new_output_dir(spark, "resolve_students", out_dir)
    result = materialize(spark, outcomes, out, "outcomes")
    write_table(t.accounts.unionByName(created), f"{out}/tables", "accounts")
    return result


def write_changes(tables, appended: dict[str, DataFrame], out: str, layout: str) -> None:
    """Write a job's table changes: ``full`` writes each changed table whole into
    ``<out>/tables``; ``delta`` writes only the new rows into ``<out>/appended``,
    to be read with ``load_tables(spark, base, deltas=[<out>/appended])``."""
    if layout == "full":
        write_tables(tables, f"{out}/tables", only=list(appended))
    elif layout == "delta":
        for name, rows in appended.items():
            write_table(rows, f"{out}/appended", name)
    else:
        raise ValueError(f"unknown layout {layout!r}")


def _register(
    spark: SparkSession, base: str, job: str, out_dir: str | None, layout: str = "full"
) -> tuple[DataFrame, str]:
    t = load_tables(spark, base)
    done = registration.register_attendees(t, load_feed(spark, base, "registration_requests"))
    out = new_output_dir(spark, job, out_dir)
    decisions = materialize(spark, done.decisions, out, "decisions")
    write_table(decisions.filter(F.col("outcome") == "INVALID_FIELD"), out, "quarantined_requests")
    write_changes(done.tables, done.appended, out, layout)
    return decisions, out


def register_attendees(
    spark: SparkSession, base: str, out_dir: str | None = None, layout: str = "full"
) -> DataFrame:
    """Apply the registration feed in request_id order; one outcome per request."""
    decisions, _ = _register(spark, base, "register_attendees", out_dir, layout)
    return registration.outcomes_of(decisions)


def receipts(spark: SparkSession, base: str) -> DataFrame:
    """Confirmation rows of the requests accepted by applying the registration feed
    (the registration is decided, not written)."""
    t = load_tables(spark, base)
    done = registration.register_attendees(t, load_feed(spark, base, "registration_requests"))
    return registration.receipts(t, done.decisions)


def registration_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per requested event and outcome, how many requests and cash requests."""
    t = load_tables(spark, base)
    decided = registration.decide_registrations(t, load_feed(spark, base, "registration_requests"))
    return registration.outcome_summary(decided)


def allocate_seats(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Seat the accepted registrations of the feed in request order; the others wait.

    Writes the seated registrations and the waiting list as two tables and
    returns both."""
    t = load_tables(spark, base)
    decided = registration.decide_registrations(t, load_feed(spark, base, "registration_requests"))
    places = stage(seating.allocate_seats(t, decided.filter(F.col("outcome") == "ACCEPTED")))
    out = new_output_dir(spark, "allocate_seats", out_dir)
    seated = materialize(spark, places.filter("seated"), out, "seated")
    return seated.unionByName(materialize(spark, places.filter("NOT seated"), out, "waiting_list"))


def cancel_events(
    spark: SparkSession, base: str, event_ids: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Cancel the events in ``event_ids`` (by default all unpublished ones): write the
    payments table afterwards and return the payments refunded, closed or left to staff."""
    t = load_tables(spark, base)
    if event_ids is None:
        event_ids = t.event_listings.filter(~F.col("is_published")).select("event_id")
    payments, report = cancelling.cancel_events(t, event_ids)
    out = new_output_dir(spark, "cancel_events", out_dir)
    write_table(payments, f"{out}/tables", "payments")
    return materialize(spark, report, out, "affected_payments")


def venue_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of events booked into one venue at overlapping times."""
    return venues.venue_conflicts(load_tables(spark, base))


def revenue_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Platform fees by organization, venue and month, with all subtotals."""
    return revenue.revenue_breakdown(load_tables(spark, base))


def mistyped_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of accounts whose emails differ by a single typing error."""
    return near_emails.mistyped_accounts(load_tables(spark, base))


def similar_audiences(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of events that share at least 5% of their buyers."""
    return audiences.similar_audiences(load_tables(spark, base))


def period_statistics(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary of sales per day and answer every period from the summaries."""
    out = new_output_dir(spark, "period_statistics", out_dir)
    summaries = materialize(spark, statistics.daily_summaries(load_tables(spark, base)), out, "daily_summaries")
    return statistics.period_statistics(summaries)


def snapshot_changes(spark: SparkSession, base: str, before: Tables, out_dir: str | None = None) -> DataFrame:
    """Compare the tables with an earlier snapshot of them.

    Writes the old and new images of all changed rows, a table each, and returns
    one row per changed primary key."""
    out = new_output_dir(spark, "snapshot_changes", out_dir)
    images = history.snapshot_images(before, load_tables(spark, base))
    changes = [history.row_changes(materialize(spark, images[spec.name], out, spec.name), spec) for spec in SNAPSHOT]
    return reduce(DataFrame.unionByName, changes)


def price_at_purchase(spark: SparkSession, base: str, earlier: list[tuple[dt.datetime, DataFrame]]) -> DataFrame:
    """Every purchase line with the price valid at its time, from dated snapshots of the tiers."""
    periods = stage(history.price_periods(earlier))
    return history.price_at_purchase(load_tables(spark, base), periods)


def event_search(spark: SparkSession, base: str, searches: DataFrame | None = None) -> DataFrame:
    """The ten best published events for each search text (by default the titles
    that organizers submitted, which shows them what already exists)."""
    if searches is None:
        searches = load_feed(spark, base, "event_submissions").select(F.col("title").alias("search_text"))
    return search.search_events(load_tables(spark, base), searches)


def apply_all_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply event submissions, registrations and staff actions, then refresh every dashboard.

    All three feeds act on the snapshot as it was: new events and orders get
    ids that no request names, so no feed can meet the rows of another.
    Writes the nine tables, one outcome per request of each feed and the
    revenue reports and queues; returns the dashboards' totals."""
    t = load_tables(spark, base)
    attendees, staff = load_feed(spark, base, "registration_requests"), load_feed(spark, base, "order_actions")
    out = new_output_dir(spark, "apply_all_requests", out_dir)
    created = submissions.create_events(t, load_feed(spark, base, "event_submissions"), attendees.select("event_id"))
    registered = registration.register_attendees(t, attendees, named_orders=staff.select("order_id"))
    payments, acted = actions.apply_payment_actions(t, staff)
    write_table(created.outcomes, out, "event_outcomes")
    write_table(registration.outcomes_of(registered.decisions), out, "registration_outcomes")
    write_table(acted, out, "action_outcomes")
    grown = {name: getattr(created.tables, name) for name in created.appended}
    grown |= {name: getattr(registered.tables, name) for name in registered.appended}
    grown["payments"] = payments.unionByName(registered.appended["payments"])
    write_tables(t.replace(**grown), f"{out}/tables")
    return revenue_dashboard(spark, f"{out}/tables", f"{out}/dashboard")


def registration_counts_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the live demand counter over the registration feed."""
    out = new_output_dir(spark, "registration_counts_stream", out_dir)
    return stream_counts.registration_counts_stream(spark, base, out)


def order_actions_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the order-actions feed as a stream; return the current payments."""
    out = new_output_dir(spark, "order_actions_stream", out_dir)
    return stream_actions.order_actions_stream(spark, base, out)


def register_attendees_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the registration feed as a stream in arrival order; return all outcomes."""
    out = new_output_dir(spark, "register_attendees_stream", out_dir)
    return stream_registration.register_attendees_stream(spark, base, out)


def failed_sign_in_bursts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Group failed sign-ins into bursts per email as they arrive; return all bursts."""
    out = new_output_dir(spark, "failed_sign_in_bursts", out_dir)
    return stream_sign_ins.failed_sign_in_bursts(spark, base, out)
