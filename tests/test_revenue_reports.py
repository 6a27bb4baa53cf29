"""Revenue reports and the sales fact against loops over the tables' rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from boxoffice import jobs
from boxoffice.sources.snapshot import load_tables
from tests.oracle import rows_of_spark, same_rows


class Snapshot:
    """The tables' rows, grouped by what they belong to."""

    def __init__(self, t):
        def grouped(table, key):
            found = defaultdict(list)
            for r in table.collect():
                found[r[key]].append(r)
            return found

        self.events = t.event_listings.collect()
        self.orgs = {r.org_id: r.org_name for r in t.organizations.collect()}
        self.tiers = grouped(t.ticket_tiers, "event_id")
        self.lines = grouped(t.purchase_lines, "ticket_id")
        self.orders = {r.order_id: r for r in t.purchases.collect()}
        self.payments = grouped(t.payments, "order_id")

    def sold(self, event) -> tuple[int, int] | None:
        """Tickets and cents of an event, None if every sale of it failed or is unpaid."""
        tickets = cents = 0
        bare = not self.tiers[event.event_id]
        for tier in self.tiers[event.event_id]:
            bare |= not self.lines[tier.ticket_id]
            for line in self.lines[tier.ticket_id]:
                paid = self.payments[line.order_id] if line.order_id in self.orders else []
                if not paid:
                    tickets, bare = tickets + line.qty, True
                for payment in paid:
                    if payment.status == "SUCCEEDED":
                        tickets, cents, bare = tickets + line.qty, cents + payment.amount_cents, True
        return (tickets, cents) if bare else None


def share(cents: int, part: str) -> int:
    return int((cents * Decimal(part)).quantize(Decimal(1), ROUND_HALF_UP))


def _latest_first(rows, starts: int):
    return sorted(rows, key=lambda r: (r[starts], r[0]), reverse=True)


def admin_report(s: Snapshot) -> list[tuple]:
    rows = []
    for e in s.events:
        if e.org_id in s.orgs and (sold := s.sold(e)):
            rows.append((e.event_id, e.title, s.orgs[e.org_id], e.starts_at, sold[0], share(sold[1], "0.07")))
    return _latest_first(rows, 3)


def org_report(s: Snapshot, org_id: int) -> list[tuple]:
    rows = []
    for e in s.events:
        if e.org_id == org_id and (sold := s.sold(e)):
            rows.append((e.event_id, e.title, e.starts_at, sold[0], share(sold[1], "0.93")))
    return _latest_first(rows, 2)


def money(cents: int) -> str:
    return f"${cents / 100:,.2f}"


def date(ts: dt.datetime) -> str:
    return ts.strftime("%b %d, %Y")


def totals(report: list[tuple]) -> tuple[str, int, int]:
    return money(sum(r[-1] for r in report)), sum(r[-2] for r in report), len(report)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def snapshot(spark, base):
    return Snapshot(load_tables(spark, base))


def test_reports(spark, base, snapshot):
    admin, own = admin_report(snapshot), org_report(snapshot, 1)
    assert len(admin) > 10 and len(own) > 0
    assert same_rows(rows_of_spark(jobs.admin_revenue_report(spark, base)), admin)
    assert same_rows(rows_of_spark(jobs.org_revenue_report(spark, base)), own)
    assert rows_of_spark(jobs.dashboard_totals(spark, base))[0][1:] == totals(own)
    assert rows_of_spark(jobs.dashboard_totals(spark, base, is_admin=True))[0][1:] == totals(admin)
    pages = [(i, title, org, date(at), n, money(cents)) for i, title, org, at, n, cents in admin]
    assert same_rows(rows_of_spark(jobs.revenue_page_rows(spark, base)), pages)
    pages = [(i, title, date(at), n, money(cents)) for i, title, at, n, cents in own]
    assert same_rows(rows_of_spark(jobs.org_revenue_page_rows(spark, base)), pages)


def test_reports_come_latest_first(spark, sf001):
    starts = [r.starts_at for r in jobs.admin_revenue_report(spark, sf001).collect()]
    assert starts == sorted(starts, reverse=True)


def test_every_dashboard(spark, base, snapshot):
    got = {r.org_id: (r.total_revenue, r.total_tickets_sold, r.events_hosted) for r in jobs.revenue_dashboard(spark, base).collect()}
    want = {org: totals(org_report(snapshot, org)) for org in snapshot.orgs}
    assert got == want | {None: totals(admin_report(snapshot))}


def test_sales_chain(spark, base, snapshot):
    """Every event, tier, line, order and payment appears with what it belongs to, or with nulls."""
    want = []
    for e in snapshot.events:
        for tier in snapshot.tiers[e.event_id] or [None]:
            for line in (snapshot.lines[tier.ticket_id] if tier else None) or [None]:
                order = snapshot.orders.get(line.order_id) if line else None
                for p in (snapshot.payments[order.order_id] if order else None) or [None]:
                    want.append((
                        e.event_id, e.org_id, tier and tier.ticket_id,
                        *((line.order_item_id, line.qty, line.unit_price_cents) if line else (None,) * 3),
                        *((order.order_id, order.buyer_user_id) if order else (None,) * 2),
                        *((p.payment_id, p.status, p.amount_cents) if p else (None,) * 3),
                    ))
    assert same_rows(rows_of_spark(jobs.sales_chain(spark, base)), want)
