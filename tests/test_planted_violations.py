"""Every declared rule is reported when a made-up snapshot breaks it."""

from __future__ import annotations

import datetime as dt

import pytest

from boxoffice.plans import integrity
from boxoffice.schema import SNAPSHOT, SNAPSHOT_BY_NAME
from boxoffice.sources.snapshot import Tables

T0 = dt.datetime(2024, 5, 1, 18, 0)
H = dt.timedelta(hours=1)
BIG = 4294967296  # one above the unsigned 32-bit range


@pytest.fixture(scope="module")
def planted(spark) -> Tables:
    # Made-up rows; each comment names the rule the row breaks.
    rows = {s.name: [] for s in SNAPSHOT}
    rows["organizations"] = [
        (1, "Chess Club"),
        (2, "x" * 121),  # too_long:org_name
        (2, "Copy"),  # unique:org_id (with the row above)
        (None, "No Key"),  # not_null:org_id
    ]
    rows["accounts"] = [
        (1, "Ada", "ada@example.edu", "000000001", None, False),
        (2, "Bo", "ADA@example.edu", "000000002", None, None),  # unique:email (case only)
        (3, "Cy", "cy@example.edu", "000000002", None, False),  # unique:student_id
        (4, "D" * 121, "d@example.edu", "1" * 21, None, False),  # too_long:full_name, too_long:student_id
        (-5, None, None, None, None, None),  # out_of_range:user_id
    ]
    rows["org_members"] = [
        (1, 1, "OWNER"),
        (9, 1, "MEMBER"),  # orphan:org_id
        (1, 99, None),  # orphan:user_id, not_null:role
    ]
    rows["event_listings"] = [
        (1, 1, "Gala", None, "Hall", T0, T0 + 2 * H, 100, True, T0),
        (2, 1, "Backwards", None, "Hall", T0, T0, 100, True, T0),  # ends_after_start
        (3, 7, "Lost Org", "é" * 40000, "Hall", T0, T0 + H, -1, True, T0),  # orphan:org_id, too_long:description, non_negative:capacity, out_of_range:capacity
    ]
    rows["ticket_tiers"] = [
        (1, 1, "General Admission", 1500, 10),
        (2, 1, "general admission", -1, 10),  # unique:event_id,name, non_negative:price_cents, out_of_range:price_cents
        (3, 42, "VIP", 100, -2),  # orphan:event_id, non_negative:qty_total, out_of_range:qty_total
    ]
    rows["purchases"] = [
        (1, 1, "ada@example.edu", T0),
        (2, None, "gone@example.edu", T0),  # a null buyer is legal
        (3, 77, "x@example.edu", T0),  # orphan:buyer_user_id
    ]
    rows["purchase_lines"] = [
        (1, 1, 1, 1, 1500),
        (2, 1, 1, 0, 1500),  # qty_positive
        (3, 55, 1, 1, -3),  # orphan:order_id, non_negative:unit_price_cents, out_of_range:unit_price_cents
        (4, 1, 66, 1, BIG),  # orphan:ticket_id, out_of_range:unit_price_cents
    ]
    rows["payments"] = [
        (1, 1, "credit_card", "SUCCEEDED", 1500, T0),
        (2, 1, "card", "paid", 10, T0),  # bad_status
        (3, 88, "cash", "PENDING", -10, T0),  # orphan:order_id, non_negative:amount_cents, out_of_range:amount_cents
    ]
    rows["fee_ledger"] = [
        (1, 1, 105, T0),
        (1, 1, 105, T0),  # unique:revenue_id (repeated row)
        (2, 99, 7, None),  # orphan:order_id, not_null:created_at
    ]
    return Tables(**{s.name: spark.createDataFrame(rows[s.name], s.struct) for s in SNAPSHOT})


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_check_rules(planted):
    assert _set(integrity.check_violations(planted)) == {
        ("event_listings", "2", "ends_after_start"),
        ("event_listings", "3", "non_negative:capacity"),
        ("ticket_tiers", "2", "non_negative:price_cents"),
        ("ticket_tiers", "3", "non_negative:qty_total"),
        ("purchase_lines", "2", "qty_positive"),
        ("purchase_lines", "3", "non_negative:unit_price_cents"),
        ("payments", "3", "non_negative:amount_cents"),
    }


def test_domain_rules(planted):
    assert _set(integrity.domain_violations(planted)) == {
        ("organizations", "2", "too_long:org_name"),
        ("organizations", None, "not_null:org_id"),
        ("accounts", "4", "too_long:full_name"),
        ("accounts", "4", "too_long:student_id"),
        ("accounts", "-5", "out_of_range:user_id"),
        ("org_members", "1,99", "not_null:role"),
        ("event_listings", "3", "too_long:description"),
        ("event_listings", "3", "out_of_range:capacity"),
        ("ticket_tiers", "2", "out_of_range:price_cents"),
        ("ticket_tiers", "3", "out_of_range:qty_total"),
        ("purchase_lines", "3", "out_of_range:unit_price_cents"),
        ("purchase_lines", "4", "out_of_range:unit_price_cents"),
        ("payments", "2", "bad_status"),
        ("payments", "3", "out_of_range:amount_cents"),
        ("fee_ledger", "2", "not_null:created_at"),
    }


def test_unique_rules(planted):
    assert _set(integrity.unique_violations(planted)) == {
        ("organizations", "org_id", "2", 2),
        ("accounts", "email", "1", 2),
        ("accounts", "email", "2", 2),
        ("accounts", "student_id", "2", 2),
        ("accounts", "student_id", "3", 2),
        ("ticket_tiers", "event_id,name", "1", 2),
        ("ticket_tiers", "event_id,name", "2", 2),
        ("fee_ledger", "revenue_id", "1", 2),
    }


def test_orphans(planted):
    assert _set(integrity.orphan_rows(planted)) == {
        ("org_members", "9,1", "org_id", 9),
        ("org_members", "1,99", "user_id", 99),
        ("event_listings", "3", "org_id", 7),
        ("ticket_tiers", "3", "event_id", 42),
        ("purchases", "3", "buyer_user_id", 77),
        ("purchase_lines", "3", "order_id", 55),
        ("purchase_lines", "4", "ticket_id", 66),
        ("payments", "3", "order_id", 88),
        ("fee_ledger", "2", "order_id", 99),
    }


def test_clean_split_lists_every_reason(planted):
    quarantined = {}
    for spec in SNAPSHOT:
        for r in integrity.quarantine_keys(integrity.annotate(planted, spec), spec).collect():
            quarantined.setdefault((r.table_name, r.row_key), []).append(list(r.reasons))
    assert quarantined[("event_listings", "3")] == [
        ["non_negative:capacity", "orphan:org_id", "out_of_range:capacity", "too_long:description"]
    ]
    assert quarantined[("fee_ledger", "1")] == [["unique:revenue_id"], ["unique:revenue_id"]]
    assert quarantined[("accounts", "2")] == [["unique:email", "unique:student_id"]]
    assert ("purchases", "2") not in quarantined and ("accounts", "1") in quarantined
    clean = integrity.annotate(planted, SNAPSHOT_BY_NAME["purchase_lines"]).filter("size(reasons) = 0")
    assert [r.order_item_id for r in clean.collect()] == [1]
