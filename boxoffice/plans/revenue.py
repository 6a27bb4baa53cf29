"""Revenue reports and dashboards.

* :func:`admin_revenue_report` — the platform's 7% fee per event across
  all organizations, latest first.
* :func:`org_revenue_report` — one organization's 93% share per event.
* :func:`dashboard_totals` — headline figures of one principal's page.
* :func:`revenue_dashboard` — every organization's dashboard and the
  admin dashboard in one pass over the data.

Per-event sums come from :func:`boxoffice.operators.chain.event_sales`;
each event's share is rounded on its own and totals add rounded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions import labels
from boxoffice.functions.money import ORGANIZER_SHARE, PLATFORM_SHARE, money_text, report_share
from boxoffice.operators.chain import event_sales
from boxoffice.operators.relations import scope_to_org
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def latest_first() -> list:
    return [F.col("starts_at").desc(), F.col("event_id").asc()]


def _admin_rows(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    orgs = t.organizations.select("org_id", "org_name")
    sales = event_sales(t) if sales is None else sales
    return sales.join(orgs, "org_id").select(
        "event_id",
        "title",
        "org_name",
        "starts_at",
        "tickets_sold",
        report_share(F.col("gross_cents"), PLATFORM_SHARE).alias("revenue_cents"),
        "org_id",
    )


def admin_revenue_report(t: Tables) -> DataFrame:
    """Tickets sold and 7% fee per event of every known organization."""
    return _admin_rows(t).drop("org_id").orderBy(*latest_first())


def _org_rows(t: Tables, events: DataFrame | None = None, sales: DataFrame | None = None) -> DataFrame:
    sales = event_sales(t, events) if sales is None else sales
    return sales.select(
        "event_id",
        "title",
        "starts_at",
        "tickets_sold",
        report_share(F.col("gross_cents"), ORGANIZER_SHARE).alias("revenue_cents"),
        "org_id",
    )


def org_revenue_report(t: Tables, org_id: int | None) -> DataFrame:
    """Tickets sold and 93% share per event of one organization.

    Events count whether or not the organization row exists; a null
    org_id selects nothing.
    """
    events = scope_to_org(t.event_listings, org_id)
    return _org_rows(t, events).drop("org_id").orderBy(*latest_first())


def _totals(report: DataFrame, role: str) -> DataFrame:
    """One row of totals, also for an empty report."""
    return report.agg(
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("total_tickets_sold"),
        F.count(F.lit(1)).alias("events_hosted"),
    ).select(
        F.lit(role).alias("role"),
        money_text(F.col("cents")).alias("total_revenue"),
        "total_tickets_sold",
        "events_hosted",
    )


def dashboard_totals(t: Tables, is_admin: bool | None, org_id: int | None) -> DataFrame:
    """Role label, money total, tickets sold and events hosted of one principal."""
    if is_admin:
        return _totals(admin_revenue_report(t), labels.ROLE_ADMIN)
    return _totals(org_revenue_report(t, org_id), labels.ROLE_ORG)


def revenue_page_rows(t: Tables) -> DataFrame:
    """Admin report rows with a report date label and money text."""
    return (
        _admin_rows(t)
        .select(
            "event_id",
            "title",
            "org_name",
            labels.date_label(F.col("starts_at"), labels.DATE_REPORT).alias("date_label"),
            "tickets_sold",
            money_text(F.col("revenue_cents")).alias("revenue_text"),
            "starts_at",
        )
        .orderBy(*latest_first())
        .drop("starts_at")
    )


def org_revenue_page_rows(t: Tables, org_id: int | None) -> DataFrame:
    """One organization's report rows with a report date label and money text."""
    return (
        org_revenue_report(t, org_id)
        .select(
            "event_id",
            "title",
            labels.date_label(F.col("starts_at"), labels.DATE_REPORT).alias("date_label"),
            "tickets_sold",
            money_text(F.col("revenue_cents")).alias("revenue_text"),
            "starts_at",
        )
        .orderBy(*latest_first())
        .drop("starts_at")
    )


def all_org_reports(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Every organization's report rows at once, tagged with org_id."""
    return _org_rows(t, sales=sales)


def admin_report_rows(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    """The admin report's rows (unordered), optionally from precomputed sales."""
    return _admin_rows(t, sales).drop("org_id")


def dashboards_from_reports(t: Tables, org_reports: DataFrame, admin_report: DataFrame) -> DataFrame:
    """Totals of every organization's dashboard plus the admin dashboard.

    One grouped pass over the tagged organization reports serves all
    organizations; organizations without events get a zero row through
    the outer join.  Totals add each event's rounded amount.
    """
    per_org = org_reports.groupBy("org_id").agg(
        F.sum("revenue_cents").alias("cents"),
        F.sum("tickets_sold").alias("tickets"),
        F.count(F.lit(1)).alias("events_hosted"),
    )
    orgs = t.organizations.select("org_id").join(per_org, "org_id", "left").select(
        "org_id",
        F.lit(False).alias("is_admin"),
        F.lit(labels.ROLE_ORG).alias("role"),
        money_text(F.coalesce(F.col("cents"), F.lit(0))).alias("total_revenue"),
        F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("total_tickets_sold"),
        F.coalesce(F.col("events_hosted"), F.lit(0)).cast("bigint").alias("events_hosted"),
    )
    admin = _totals(admin_report, labels.ROLE_ADMIN).select(
        F.lit(None).cast("bigint").alias("org_id"),
        F.lit(True).alias("is_admin"),
        "role",
        "total_revenue",
        "total_tickets_sold",
        "events_hosted",
    )
    return orgs.unionByName(admin)


def revenue_dashboard(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Totals of every organization's dashboard plus the admin dashboard."""
    sales = event_sales(t) if sales is None else sales
    return dashboards_from_reports(t, all_org_reports(t, sales), admin_report_rows(t, sales))


def revenue_breakdown(t: Tables) -> DataFrame:
    """The admin report added up by every subset of organization, venue and month.

    ``grouped_by`` names the subset; the row without any is the grand total,
    which an empty report has too. Amounts are rounded per event only."""
    venues = t.event_listings.select("event_id", "venue")
    report = stage(
        _admin_rows(t).join(venues, "event_id").select(
            "org_id", "venue", F.trunc(F.col("starts_at").cast("date"), "month").alias("month"), "tickets_sold", "revenue_cents"
        )
    )
    keys = ["org_id", "venue", "month"]
    sums = [
        F.count(F.lit(1)).alias("events"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("tickets_sold", "revenue_cents")],
    ]
    parts = report.cube(*keys).agg(F.grouping_id().alias("absent"), *sums).filter(F.col("absent") < 7)
    names = [F.when(F.col("absent").bitwiseAND(4 >> place) == 0, key) for place, key in enumerate(keys)]
    nothing = [F.lit(None).cast(report.schema[k].dataType).alias(k) for k in keys]
    total = report.agg(*sums).select(F.lit("").alias("grouped_by"), *nothing, "events", "tickets_sold", "revenue_cents")
    return parts.select(F.concat_ws(",", *names).alias("grouped_by"), *keys, "events", "tickets_sold", "revenue_cents").unionByName(total)
