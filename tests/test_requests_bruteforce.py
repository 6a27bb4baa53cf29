"""Request jobs against plain-Python versions that handle requests one at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxoffice.plans import onboarding, principals, submissions
from boxoffice.sources.snapshot import load_feed, load_tables
from tests.sequential_model import next_id, text_key
from tests.test_registration import _dicts
from tests.test_submissions import py_bad_fields, py_price, py_quantity, py_start

FOLDERS = ["sf0.001", "odd"]


def _base(folder: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{folder}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_create_events_equals_one_by_one(spark, folder):
    base = _base(folder)
    t = load_tables(spark, base)
    subs = load_feed(spark, base, "event_submissions")
    made = submissions.create_events(t, subs)
    got = {r.request_id: tuple(r) for r in made.outcomes.collect()}

    orgs = {r["org_id"] for r in _dicts(t.organizations)}
    next_event = next_id([r["event_id"] for r in _dicts(t.event_listings)], [r["event_id"] for r in _dicts(t.ticket_tiers)])
    next_ticket = next_id([r["ticket_id"] for r in _dicts(t.ticket_tiers)], [r["ticket_id"] for r in _dicts(t.purchase_lines)])
    seen = {}
    for r in _dicts(subs):
        seen.setdefault(r["request_id"], r)
    for rid in sorted(seen):
        r = seen[rid]
        desc_bytes = len(r["description"].encode("utf-8")) if r["description"] is not None else 0
        if r["is_admin"]:
            outcome = "ADMIN_FORBIDDEN"
        elif r["org_id"] is None:
            outcome = "NO_ORG"
        elif py_bad_fields(r) or desc_bytes > 65535:
            outcome = "INVALID_FIELD"
        elif r["org_id"] not in orgs:
            outcome = "ORG_NOT_FOUND"
        else:
            outcome = "ACCEPTED"
        if outcome == "ACCEPTED":
            start = py_start(r["starts_at_text"])
            want = (rid, outcome, start, start + dt.timedelta(hours=2),
                    py_price(r["price_text"]), py_quantity(r["quantity_text"]), next_event, next_ticket)
            next_event += 1
            next_ticket += 1
        else:
            want = (rid, outcome, None, None, None, None, None, None)
        assert got[rid] == want, r
    assert set(got) == set(seen)


def _signups(spark, t):
    # Sign-up requests built from the organizations, as an onboarding batch would arrive.
    return t.organizations.select(
        F.col("org_id").alias("request_id"),
        "org_name",
        F.concat(F.lit("host"), (F.col("org_id") % 300).cast("string"), F.lit("@example.org")).alias("email"),
        F.lit("x").alias("password_hash"),
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_onboarding_equals_one_by_one(spark, folder):
    t = load_tables(spark, _base(folder))
    requests = _signups(spark, t)
    done = onboarding.onboard_organizations(t, requests)
    got = sorted(tuple(r) for r in done.outcomes.select("request_id", "outcome", "owner_name", "user_id", "org_id").collect())

    emails = {text_key(a["email"]) for a in _dicts(t.accounts) if a["email"] is not None}
    members = _dicts(t.org_members)
    buyers = [p["buyer_user_id"] for p in _dicts(t.purchases)]
    next_user = next_id([a["user_id"] for a in _dicts(t.accounts)], [m["user_id"] for m in members], buyers)
    hosts = [e["org_id"] for e in _dicts(t.event_listings)]
    next_org = next_id([o["org_id"] for o in _dicts(t.organizations)], [m["org_id"] for m in members], hosts)
    want = []
    for r in sorted(_dicts(requests), key=lambda r: r["request_id"]):
        if r["org_name"] is None or r["email"] is None:
            want.append((r["request_id"], "INVALID_FIELD", None, None, None))
        elif text_key(r["email"]) in emails:
            want.append((r["request_id"], "EMAIL_TAKEN", None, None, None))
        elif len(r["org_name"]) > 114:
            want.append((r["request_id"], "INVALID_FIELD", None, None, None))
        else:
            emails.add(text_key(r["email"]))
            want.append((r["request_id"], "ACCEPTED", r["org_name"] + " Admin", next_user, next_org))
            next_user += 1
            next_org += 1
    assert got == sorted(want)
    accepted = [w for w in want if w[1] == "ACCEPTED"]
    assert done.tables.org_members.filter("role = 'OWNER'").join(
        done.outcomes.filter("outcome = 'ACCEPTED'"), ["org_id", "user_id"]
    ).count() == len(accepted)


@pytest.mark.parametrize("folder", FOLDERS)
def test_principals_equal_one_by_one(spark, folder):
    t = load_tables(spark, _base(folder))
    requests = t.purchases.select(F.col("order_id").alias("request_id"), "email")
    got = sorted(tuple(r) for r in principals.resolve_principals(t, requests).collect())

    accounts = sorted(_dicts(t.accounts), key=lambda a: a["user_id"])
    by_email = {}
    for a in accounts:
        if a["email"] is not None and a["password_hash"]:
            by_email.setdefault(text_key(a["email"]), a)
    first_org = {}
    for m in _dicts(t.org_members):
        first_org[m["user_id"]] = min(first_org.get(m["user_id"], m["org_id"]), m["org_id"])
    want = []
    for r in _dicts(requests):
        a = by_email.get(text_key(r["email"])) if r["email"] is not None else None
        if a is None:
            want.append((r["request_id"], None, None, None))
        else:
            admin = bool(a["is_admin"])
            want.append((r["request_id"], a["user_id"], admin, None if admin else first_org.get(a["user_id"])))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tier_inserts_by_title_equal_brute_force(spark, folder):
    base = _base(folder)
    t = load_tables(spark, base)
    titles = load_feed(spark, base, "event_submissions").select("title")
    got = sorted(tuple(r) for r in submissions.insert_by_lookup(t, titles, "Late Entry", 500, 50).collect())

    wanted_titles = {text_key(r["title"]) for r in _dicts(titles) if r["title"] is not None}
    has_late = {r["event_id"] for r in _dicts(t.ticket_tiers) if text_key(r["name"]) == text_key("Late Entry")}
    matched = sorted(
        {e["event_id"] for e in _dicts(t.event_listings) if text_key(e["title"]) in wanted_titles} - has_late
    )
    first = next_id([r["ticket_id"] for r in _dicts(t.ticket_tiers)], [r["ticket_id"] for r in _dicts(t.purchase_lines)])
    want = [(first + i, e, "Late Entry", 500, 50) for i, e in enumerate(matched)]
    assert got == want
