"""Sign-in attempts, merged accounts and admission lists against one-at-a-time versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.plans.doors import door_lists
from boxoffice.plans.merging import merge_duplicate_accounts
from boxoffice.sources.snapshot import load_feed, load_tables
from tests.sequential_model import text_key


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sign_in_attempts(spark, folder):
    t = load_tables(spark, folder)
    by_email, orgs = defaultdict(list), defaultdict(list)
    for a in t.accounts.collect():
        if a.email is not None:
            by_email[text_key(a.email)].append(a)
    for m in t.org_members.collect():
        orgs[m.user_id].append(m.org_id)
    want = {}
    for r in load_feed(spark, folder, "sign_in_requests").collect():
        found = by_email.get(text_key(r.email), []) if r.email is not None else []
        usable = sorted((a for a in found if a.password_hash), key=lambda a: a.user_id)
        principal = (None, None, None)
        if not found:
            outcome = "UNKNOWN_EMAIL"
        elif not usable:
            outcome = "NO_PASSWORD"
        elif r.password_hash != usable[0].password_hash:
            outcome = "WRONG_PASSWORD"
        else:
            outcome, a = "SIGNED_IN", usable[0]
            principal = (a.user_id, bool(a.is_admin), None if a.is_admin else min(orgs[a.user_id], default=None))
        want[r.request_id] = (r.request_id, outcome, *principal)
    got = [tuple(r) for r in jobs.sign_in_attempts(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[0]) == [want[i] for i in sorted(want)]
    assert {r[1] for r in got} >= {"UNKNOWN_EMAIL", "SIGNED_IN", "WRONG_PASSWORD"}


def persons(accounts) -> dict[int, int]:
    """Lowest user_id of each account's person, by repeated passes over shared texts."""
    kept = {a.user_id: a.user_id for a in accounts}
    changed = True
    while changed:
        changed = False
        for column in ("email", "student_id"):
            lowest = {}
            for a in accounts:
                if a[column] is not None:
                    key = text_key(a[column])
                    lowest[key] = min(lowest.get(key, a.user_id), kept[a.user_id])
            for a in accounts:
                if a[column] is not None and lowest[text_key(a[column])] < kept[a.user_id]:
                    kept[a.user_id], changed = lowest[text_key(a[column])], True
    return kept


def check_merge(t):
    kept = persons(t.accounts.collect())
    bought = Counter(p.buyer_user_id for p in t.purchases.collect())
    after, changes = merge_duplicate_accounts(t)
    assert sorted(map(tuple, changes.collect())) == sorted((u, k, bought[u]) for u, k in kept.items() if u != k)
    buyers = {p.order_id: p.buyer_user_id for p in t.purchases.collect()}
    assert {p.order_id: p.buyer_user_id for p in after.purchases.collect()} == {o: kept.get(b, b) for o, b in buyers.items()}
    members = [(m.org_id, m.user_id) for m in after.org_members.collect()]
    assert sorted(members) == sorted({(m.org_id, kept.get(m.user_id, m.user_id)) for m in t.org_members.collect()})
    assert {a.user_id for a in after.accounts.collect()} == set(kept.values())
    assert merge_duplicate_accounts(after)[1].count() == 0


def test_merged_accounts(spark, folder):
    check_merge(load_tables(spark, folder))


def test_merging_follows_chains_and_keeps_ownership(spark, sf001):
    t = load_tables(spark, sf001)
    # Made-up accounts: 1 to 30 share emails and student ids in turn, so that only the chain joins them all.
    chain = t.accounts.sparkSession.range(1, 31).select(
        F.col("id").alias("user_id"),
        F.lit("Test Person").alias("full_name"),
        F.concat(F.lit("Chain"), F.floor(F.col("id") / 2)).alias("email"),
        F.concat(F.lit("s"), F.floor((F.col("id") + 1) / 2)).alias("student_id"),
        F.lit(None).cast("string").alias("password_hash"),
        F.lit(False).alias("is_admin"),
    )
    roles = spark.createDataFrame([(5, 1, "MEMBER"), (5, 9, "OWNER"), (6, 12, "MEMBER")], "org_id long, user_id long, role string")
    planted = t.replace(accounts=chain.select(t.accounts.columns), org_members=roles.select(t.org_members.columns))
    check_merge(planted)
    after, _ = merge_duplicate_accounts(planted)
    assert sorted((m.org_id, m.user_id, m.role) for m in after.org_members.collect()) == [(5, 1, "OWNER"), (6, 1, "MEMBER")]


def test_door_lists(spark, folder):
    t = load_tables(spark, folder)
    events = {e.event_id for e in t.event_listings.collect()}
    tiers = {x.ticket_id: x.event_id for x in t.ticket_tiers.collect() if x.event_id in events}
    orders = {p.order_id: p for p in t.purchases.collect()}
    accounts = {a.user_id: a for a in t.accounts.collect()}
    statuses, held = defaultdict(list), Counter()
    for p in t.payments.collect():
        statuses[p.order_id].append(p.status)
    for line in t.purchase_lines.collect():
        if line.ticket_id in tiers and line.order_id in orders:
            held[tiers[line.ticket_id], line.order_id] += line.qty
    want = []
    for (event, order), tickets in held.items():
        paid = statuses[order]
        if paid and all(s in ("FAILED", "REFUNDED") for s in paid):
            continue
        buyer = accounts.get(orders[order].buyer_user_id)
        names = (buyer.full_name, buyer.student_id) if buyer else (None, None)
        want.append((event, order, *names, orders[order].email, tickets, "PAID" if "SUCCEEDED" in paid else "PAY AT DOOR"))
    assert sorted(map(tuple, door_lists(t).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
