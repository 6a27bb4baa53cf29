"""Event submissions: parsing equals Python's own parsers, creation follows the rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from boxoffice.plans import submissions
from boxoffice.schema import EVENT_SUBMISSIONS, INT32_MAX, SNAPSHOT
from boxoffice.sources.snapshot import Tables, load_feed, load_tables


def py_start(text):
    for fmt in ("%Y-%m-%dT%H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except (ValueError, TypeError):
            pass
    return None


def py_price(text):
    try:
        value = float(text)
    except (ValueError, TypeError):
        return None
    if math.isnan(value) or math.isinf(value) or text.strip().lower().lstrip("+-") in ("nan", "inf", "infinity"):
        return None
    return int(value * 100)


def py_quantity(text):
    try:
        return int(text)
    except (ValueError, TypeError):
        return None


def py_bad_fields(r):
    bad = []
    for name, parsed in (("price_text", py_price(r["price_text"])), ("quantity_text", py_quantity(r["quantity_text"]))):
        if parsed is None or parsed < 0 or parsed > INT32_MAX:
            bad.append(name)
    if py_start(r["starts_at_text"]) is None:
        bad.append("starts_at_text")
    for name in ("title", "venue"):
        if r[name] is None or len(r[name]) > 200:
            bad.append(name)
    return sorted(bad)


def _in_long(v):
    return v if v is None or -(2**63) <= v < 2**63 else None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_validation_equals_python_parsers(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    subs = load_feed(spark, base, "event_submissions")
    got = {r.request_id: r for r in submissions.validate_event_submissions(subs).collect()}
    rows = {r.request_id: r.asDict() for r in subs.collect()}
    assert set(got) == set(rows)
    for rid, r in rows.items():
        g = got[rid]
        assert g.starts_at == py_start(r["starts_at_text"]), r
        assert g.price_cents == _in_long(py_price(r["price_text"])), r
        assert g.quantity == _in_long(py_quantity(r["quantity_text"])), r
        assert list(g.bad_fields) == py_bad_fields(r), r


def test_parsing_edge_texts(spark):
    # Made-up form texts covering each accepted and rejected shape.
    texts = [
        "2024-03-05T18:30", "2024-3-5T8:3", "2024-03-05 18:30:00", "2024-03-05 \t 18:30:00",
        "2024-03-05T18:30:00", "05-03-2024 18:30", "2024-03-05", "", " 2024-03-05T18:30",
        "2024-02-30T10:00", "2024-03-05 18:30:60", "2024-13-01T00:00",
    ]
    prices = ["19.99", " 8.10 ", "1,000", "abc", "-5", "1e2", "5.", ".5", "1_000.5", "1__0", "nan", "inf", "1e309", "+3"]
    qtys = ["1.5", "1_000", "-1", "twenty", "4294967296", " 12 ", "+5", "007", "1__0"]
    n = max(len(texts), len(prices), len(qtys))
    rows = [
        (i, dt.datetime(2024, 1, 1), False, 1, "T", None, "V",
         texts[i % len(texts)], prices[i % len(prices)], qtys[i % len(qtys)])
        for i in range(n)
    ]
    subs = spark.createDataFrame(rows, EVENT_SUBMISSIONS.struct)
    for r in submissions.validate_event_submissions(subs).collect():
        src = rows[r.request_id]
        assert r.starts_at == py_start(src[7]), src[7]
        assert r.price_cents == _in_long(py_price(src[8])), src[8]
        assert r.quantity == _in_long(py_quantity(src[9])), src[9]


def _tables(spark) -> Tables:
    # A made-up snapshot with organizations 1 and 2 and one existing event and tier.
    t0 = dt.datetime(2024, 3, 5, 18, 0)
    rows = {s.name: [] for s in SNAPSHOT}
    rows["organizations"] = [(1, "Chess Club"), (2, "Film Society")]
    rows["event_listings"] = [(7, 1, "Old", "", "Hall", t0, t0 + dt.timedelta(hours=2), 10, True, t0)]
    rows["ticket_tiers"] = [(30, 7, "General Admission", 100, 10)]
    return Tables(**{s.name: spark.createDataFrame(rows[s.name], s.struct) for s in SNAPSHOT})


def test_create_events_outcomes_and_rows(spark):
    t = _tables(spark)
    at = dt.datetime(2024, 2, 1, 9, 0)
    ok = ("Gala", None, "Main Hall", "2024-05-01T19:00", "19.99", "120")
    rows = [
        (1, at, True, 1, *ok),
        (2, at, None, None, *ok),
        (3, at, False, 1, "Gala", None, "Main Hall", "2024-05-01", "19.99", "120"),
        (4, at, False, 99, *ok),
        (5, at, False, 2, *ok),
        (6, at, None, 1, "Talk", "x" * 70000, "Room", "2024-05-01 10:00:00", "0", "5"),
        (7, at, None, 1, "Talk", "Fine", "Room", "2024-05-01 10:00:00", "0", "5"),
        (7, at, None, 1, "Talk", "Fine", "Room", "2024-05-01 10:00:00", "0", "5"),
    ]
    made = submissions.create_events(t, spark.createDataFrame(rows, EVENT_SUBMISSIONS.struct))
    out = {r.request_id: r for r in made.outcomes.collect()}
    assert {k: v.outcome for k, v in out.items()} == {
        1: "ADMIN_FORBIDDEN", 2: "NO_ORG", 3: "INVALID_FIELD", 4: "ORG_NOT_FOUND",
        5: "ACCEPTED", 6: "INVALID_FIELD", 7: "ACCEPTED",
    }
    assert (out[5].event_id, out[5].ticket_id, out[7].event_id, out[7].ticket_id) == (8, 31, 9, 32)
    assert out[5].price_cents == 1998 and out[5].quantity == 120
    assert out[5].ends_at == dt.datetime(2024, 5, 1, 21, 0)
    assert out[1].event_id is None and out[1].starts_at is None
    new_event = made.tables.event_listings.filter(F.col("event_id") == 8).first()
    assert new_event.description == "" and new_event.is_published and new_event.capacity == 120
    assert new_event.created_at == at
    tier = made.tables.ticket_tiers.filter(F.col("ticket_id") == 31).first()
    assert (tier.event_id, tier.name, tier.price_cents, tier.qty_total) == (8, "General Admission", 1998, 120)


def test_create_events_on_feed(spark, sf001):
    t = load_tables(spark, sf001)
    made = submissions.create_events(t, load_feed(spark, sf001, "event_submissions"))
    outcomes = made.outcomes
    assert outcomes.count() == load_feed(spark, sf001, "event_submissions").select("request_id").distinct().count()
    accepted = outcomes.filter("outcome = 'ACCEPTED'")
    assert accepted.count() == made.tables.event_listings.count() - t.event_listings.count()
    assert accepted.select("event_id").distinct().count() == accepted.count()
