"""Golden answers on a small made-up snapshot that exercises the report rules.

Organizations 1-3 (3 has no events), users 1-3, every line of quantity 1.
Event 5 is unpublished; events 1 and 7 share title and start.

event  org  tiers (id: cents)   orders                                   sold  fee  net
1      1    1: 1500, 2: 150     three on tier 1: SUCCEEDED/FAILED/REFUNDED  1   105  1395
2      1    3: 0                none                                      0     0     0
3      1    4: 1000             two PENDING, one without buyer           (absent: no kept row)
4      2    none                none                                      0     0     0
5      2    5: 150              one SUCCEEDED                             1    11   140
6      2    6: 100, 7: 200      one order on both, one payment of 300     2    42   558
7      2    8: 500              one order without payment                 1     0     0
"""

from __future__ import annotations

import datetime as dt

import pytest

from boxoffice.operators.chain import first_ticket
from boxoffice.plans import catalog, orders, revenue
from boxoffice.schema import SNAPSHOT
from boxoffice.sources.snapshot import Tables

T0 = dt.datetime(2024, 3, 5, 18, 7)


@pytest.fixture(scope="module")
def edge(spark) -> Tables:
    h = dt.timedelta(hours=1)
    rows = {s.name: [] for s in SNAPSHOT}
    rows["organizations"] = [(1, "Chess Club"), (2, "Film Society"), (3, "Quiet Org")]
    rows["accounts"] = [
        (1, "Ada Lovelace", "ada@example.edu", "000000001", None, False),
        (2, "Bo Chen", "bo@example.edu", "000000002", None, False),
        (3, "Admin", "admin@example.edu", None, "h", True),
    ]
    starts = {1: T0, 2: T0 + 24 * h, 3: T0 + 48 * h, 4: T0 + 72 * h, 5: T0 + 96 * h, 6: T0 + 120 * h, 7: T0}
    titles = {1: "Gala", 7: "Gala"}
    rows["event_listings"] = [
        (e, 1 if e <= 3 else 2, titles.get(e, f"Event {e}"), None if e != 6 else "", "Hall",
         starts[e], starts[e] + 2 * h, 100, e != 5, T0)
        for e in range(1, 8)
    ]
    rows["ticket_tiers"] = [
        (1, 1, "General Admission", 1500, 10), (2, 1, "Early Bird", 150, 10), (3, 2, "General Admission", 0, 10),
        (4, 3, "General Admission", 1000, 10), (5, 5, "General Admission", 150, 10),
        (6, 6, "General Admission", 100, 10), (7, 6, "VIP", 200, 10), (8, 7, "General Admission", 500, 10),
    ]
    orders_ = [(10, 1, 1), (11, 1, 1), (12, 1, 1), (13, 3, 4), (14, 3, 4), (15, 5, 5), (16, 6, 6), (17, 7, 8)]
    rows["purchases"] = [
        (o, None if o == 14 else 1 + o % 2, "buyer@example.edu", T0 + o * h) for o, _, _ in orders_
    ]
    rows["purchase_lines"] = [(100 + o, o, tier, 1, 0) for o, _, tier in orders_] + [(200, 16, 7, 1, 0)]
    rows["payments"] = [
        (1000, 10, "credit_card", "SUCCEEDED", 1500, T0),
        (1001, 11, "credit_card", "FAILED", 1500, T0),
        (1002, 12, "credit_card", "REFUNDED", 1500, T0),
        (1003, 13, "cash", "PENDING", 1000, T0),
        (1004, 14, "cash", "PENDING", 1000, T0),
        (1005, 15, "credit_card", "SUCCEEDED", 150, T0),
        (1006, 16, "credit_card", "SUCCEEDED", 300, T0),
    ]
    return Tables(**{s.name: spark.createDataFrame(rows[s.name], s.struct) for s in SNAPSHOT})


def _by_event(df, *cols):
    return {r.event_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_admin_report(edge):
    got = _by_event(revenue.admin_revenue_report(edge), "tickets_sold", "revenue_cents")
    assert got == {1: (1, 105), 2: (0, 0), 4: (0, 0), 5: (1, 11), 6: (2, 42), 7: (1, 0)}


def test_org_reports(edge):
    assert _by_event(revenue.org_revenue_report(edge, 1), "tickets_sold", "revenue_cents") == {
        1: (1, 1395), 2: (0, 0)
    }
    assert _by_event(revenue.org_revenue_report(edge, 2), "tickets_sold", "revenue_cents") == {
        4: (0, 0), 5: (1, 140), 6: (2, 558), 7: (1, 0)
    }
    assert revenue.org_revenue_report(edge, None).count() == 0


def test_report_order_is_latest_first_then_event_id(edge):
    assert [r.event_id for r in revenue.admin_revenue_report(edge).collect()] == [6, 5, 4, 2, 1, 7]


@pytest.mark.parametrize(
    "is_admin, org_id, want",
    [
        (True, None, ("Admin (7% Cut)", "$1.58", 5, 6)),
        (False, 1, ("Organization (Net Revenue)", "$13.95", 1, 2)),
        (False, 2, ("Organization (Net Revenue)", "$6.98", 4, 4)),
        (False, 3, ("Organization (Net Revenue)", "$0.00", 0, 0)),
        (None, None, ("Organization (Net Revenue)", "$0.00", 0, 0)),
    ],
)
def test_dashboard_totals(edge, is_admin, org_id, want):
    rows = revenue.dashboard_totals(edge, is_admin, org_id).collect()
    assert len(rows) == 1 and tuple(rows[0]) == want


def test_all_dashboards_at_once(edge):
    got = {(r.org_id, r.is_admin): (r.total_revenue, r.total_tickets_sold, r.events_hosted)
           for r in revenue.revenue_dashboard(edge).collect()}
    assert got == {
        (1, False): ("$13.95", 1, 2), (2, False): ("$6.98", 4, 4), (3, False): ("$0.00", 0, 0),
        (None, True): ("$1.58", 5, 6),
    }


def test_catalog_prices_and_labels(edge):
    listed = _by_event(catalog.event_catalog(edge), "price_cents")
    assert listed == {1: (150,), 2: (0,), 3: (1000,), 4: (None,), 6: (100,), 7: (500,)}
    cards = {r.event_id: r for r in catalog.event_cards(edge).collect()}
    assert (cards[2].price_label_featured, cards[2].price_label_catalog) == ("Free", "FREE")
    assert cards[4].price_label_featured is None
    assert cards[1].price_label_catalog == "$1.50"
    assert (cards[1].date_short, cards[1].date_long) == ("Mar 05", "Mar 05 at 06:07 PM")
    assert cards[1].description_text == "Join us for Gala!"
    assert cards[6].description_text == "Join us for Event 6!"
    featured = [r.event_id for r in catalog.featured_events(edge, 3).collect()]
    assert featured == [1, 7, 2]


def test_first_ticket_is_lowest_id_not_cheapest(edge):
    assert _by_event(first_ticket(edge), "ticket_id", "price_cents")[1] == (1, 1500)


def test_pending_queue_needs_a_buyer(edge):
    rows = orders.pending_orders(edge).collect()
    assert [(r.order_id, r.title, r.amount_cents) for r in rows] == [(13, "Event 3", 1000)]
    assert orders.org_pending_orders(edge, 2).count() == 0
