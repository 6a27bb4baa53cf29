"""Registration and student resolution equal handling requests one at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxoffice.operators.ids import store_once_each
from boxoffice.plans import registration
from boxoffice.schema import SNAPSHOT, REGISTRATION_REQUESTS
from boxoffice.sources.snapshot import Tables, load_feed, load_tables
from tests.sequential_model import other_references, register_one_by_one, resolve_one_by_one

COLUMNS = registration.OUTCOME_COLUMNS


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _model_inputs(t: Tables, requests):
    return dict(
        accounts=_dicts(t.accounts),
        events=_dicts(t.event_listings),
        tiers=_dicts(t.ticket_tiers),
        purchases=_dicts(t.purchases),
        lines=_dicts(t.purchase_lines),
        requests=_dicts(requests),
        **other_references(t),
    )


def _spark_outcomes(t, requests):
    done = registration.register_attendees(t, requests)
    return sorted(tuple(r) for r in registration.outcomes_of(done.decisions).select(*COLUMNS).collect())


def _model_outcomes(t, requests):
    rows = register_one_by_one(**_model_inputs(t, requests))
    return sorted(tuple(r[c] for c in COLUMNS) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_register_attendees_equals_one_by_one(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = load_tables(spark, base)
    requests = load_feed(spark, base, "registration_requests")
    got = _spark_outcomes(t, requests)
    want = _model_outcomes(t, requests)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resolve_students_equals_one_by_one(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = load_tables(spark, base)
    requests = load_feed(spark, base, "registration_requests")
    outcomes, _ = registration.resolve_students(t, requests)
    got = sorted(tuple(r) for r in outcomes.select("request_id", "outcome", "user_id").collect())
    want = sorted(resolve_one_by_one(
        _dicts(t.accounts), _dicts(requests), other_references(t)["other_users"] + [p["buyer_user_id"] for p in _dicts(t.purchases)]
    ))
    assert got == want


def _edge_tables(spark) -> Tables:
    """A small made-up snapshot: orgs 1-3, users 1-3, events 1-7, tiers 1-8."""
    t0 = dt.datetime(2024, 3, 5, 18, 0)
    rows = {
        "organizations": [(1, "Chess Club"), (2, "Film Society"), (3, "Quiet Org")],
        "accounts": [
            (1, "Ada", "ada@example.edu", "s-old-1", None, False),
            (2, "Bo", "bo@example.edu", "s-old-2", "h", False),
            (3, "Cy", "cy@example.edu", None, "h", True),
        ],
        "org_members": [],
        "event_listings": [
            (i, 1 if i <= 3 else 2, f"Event {i}", None, "Hall", t0, t0 + dt.timedelta(hours=2), 100, i != 5, t0)
            for i in range(1, 8)
        ],
        "ticket_tiers": [
            (1, 1, "General Admission", 1500, 10), (2, 1, "VIP", 150, 10), (3, 2, "General Admission", 0, 10),
            (4, 3, "General Admission", 1000, 10), (5, 5, "General Admission", 150, 10),
            (6, 6, "General Admission", 100, 10), (7, 6, "VIP", 200, 10), (8, 7, "General Admission", 500, 10),
        ],
        "purchases": [], "purchase_lines": [], "payments": [], "fee_ledger": [],
    }
    return Tables(**{s.name: spark.createDataFrame(rows[s.name], s.struct) for s in SNAPSHOT})


def test_second_round_of_account_claims(spark):
    # Made-up requests: new students s1, s2 competing for emails a@ and b@.
    t = _edge_tables(spark)
    at = dt.datetime(2024, 1, 1)
    reqs = [
        (1, at, at, 99, "N1", "a@example.edu", "s1", "card"),
        (2, at, at, 4, "N3", "a@example.edu", "s3", "card"),
        (3, at, at, 1, "N1", "a@example.edu", "s1", "card"),
        (4, at, at, 1, "N2", "A@example.edu", "s2", "card"),
        (5, at, at, 1, "N2", "b@example.edu", "s2", "cash"),
        (6, at, at, 1, "N1", "c@example.edu", "s1", "card"),
        (7, at, at, 5, "N1", "b@example.edu", "s1", "cash"),
        (7, at, at, 5, "N1", "b@example.edu", "s1", "cash"),
    ]
    requests = spark.createDataFrame(reqs, REGISTRATION_REQUESTS.struct)
    got = {r[0]: r[1] for r in _spark_outcomes(t, requests)}
    assert got == {
        1: "EVENT_NOT_FOUND", 2: "NO_TICKET", 3: "ACCEPTED", 4: "EMAIL_TAKEN",
        5: "ACCEPTED", 6: "ALREADY_REGISTERED", 7: "ACCEPTED",
    }
    assert _spark_outcomes(t, requests) == _model_outcomes(t, requests)


def test_accepted_rows_are_appended(spark):
    t = _edge_tables(spark)
    at = dt.datetime(2024, 1, 1)
    reqs = [
        (10, at, at, 1, "Old Ada", "other@example.edu", "S-OLD-1", "cash"),
        (11, at, at, 1, "New", "new@example.edu", "s9", None),
    ]
    requests = spark.createDataFrame(reqs, REGISTRATION_REQUESTS.struct)
    done = registration.register_attendees(t, requests)
    outcomes = {r.request_id: r for r in registration.outcomes_of(done.decisions).collect()}
    assert outcomes[10].user_id == 1 and not outcomes[10].is_new_user
    assert outcomes[10].payment_status == "PENDING"
    assert outcomes[11].user_id == 4 and outcomes[11].is_new_user
    fees = {r.order_id: r.platform_fee_cents for r in done.tables.fee_ledger.collect()}
    assert sorted(fees.values()) == [105, 105]
    assert done.tables.accounts.filter(F.col("user_id") == 4).first().student_id == "s9"
    payments = {r.order_id: (r.provider, r.status) for r in done.tables.payments.collect()}
    assert payments[outcomes[10].order_id] == ("cash", "PENDING")
    assert payments[outcomes[11].order_id] == ("credit_card", "SUCCEEDED")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_receipts_and_summary_equal_one_by_one(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = load_tables(spark, base)
    requests = load_feed(spark, base, "registration_requests")
    done = registration.register_attendees(t, requests)
    model = {r["request_id"]: r for r in register_one_by_one(**_model_inputs(t, requests))}
    submitted = {r["request_id"]: r for r in _dicts(requests)}
    events = {e["event_id"]: e for e in _dicts(t.event_listings)}

    want_receipts = sorted(
        (
            rid, m["order_id"], submitted[rid]["full_name"], events[submitted[rid]["event_id"]]["title"],
            events[submitted[rid]["event_id"]]["starts_at"],
            events[submitted[rid]["event_id"]]["starts_at"].strftime("%Y-%m-%d %H:%M:%S"),
            events[submitted[rid]["event_id"]]["venue"],
            "PAID" if m["payment_status"] == "SUCCEEDED" else "PAY AT DOOR",
        )
        for rid, m in model.items()
        if m["outcome"] == "ACCEPTED"
    )
    got_receipts = sorted(tuple(r) for r in registration.receipts(t, done.decisions).collect())
    assert got_receipts == want_receipts

    summary: dict = {}
    for rid, m in model.items():
        key = (submitted[rid]["event_id"], m["outcome"])
        n, cash = summary.get(key, (0, 0))
        summary[key] = (n + 1, cash + (submitted[rid]["payment_method"] == "cash"))
    got_summary = {
        (r.event_id, r.outcome): (r.requests, r.cash_requests)
        for r in registration.outcome_summary(done.decisions).collect()
    }
    assert got_summary == summary


def test_requests_leave_their_texts_behind_while_accounts_are_resolved(spark, sf001):
    requests = load_feed(spark, sf001, "registration_requests").withColumn("seq", F.col("request_id"))
    found = registration.resolve_student_accounts(load_tables(spark, sf001), requests, F.lit(True))
    assert not {"full_name", "email", "student_id"} & set(found.requests.columns)
    assert found.requests.count() == requests.count()


def test_requests_of_known_students_skip_the_email_steps(spark, sf001):
    requests = load_feed(spark, sf001, "registration_requests").withColumn("seq", F.col("request_id"))
    found = registration.resolve_student_accounts(load_tables(spark, sf001), requests, F.lit(True)).requests
    assert not found.filter("snap_user IS NOT NULL").isEmpty()
    assert found.filter("snap_user IS NOT NULL AND email_taken IS NOT NULL").isEmpty()


def test_replays_are_stored_once(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, None)]
    stored = store_once_each(spark.createDataFrame(rows, "request_id bigint, email string"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(set(rows), key=str)
