"""Seats, venues, cancellations, audiences, search and statistics against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.plans import registration, search
from boxoffice.plans.audiences import similar_audiences
from boxoffice.plans.cancelling import cancel_events
from boxoffice.plans.near_emails import mistyped_emails
from boxoffice.plans.revenue import revenue_breakdown
from boxoffice.plans.seating import allocate_seats
from boxoffice.plans.venues import venue_conflicts
from boxoffice.sources.snapshot import load_feed, load_tables
from boxoffice.streaming.sign_ins import failed_sign_in_bursts
from tests.oracle import rows_of_spark, same_rows
from tests.sequential_model import text_key
from tests.test_revenue_reports import Snapshot, admin_report
from tests.test_streaming import land, split_feed


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def seats_by_hand(t, accepted) -> list[tuple]:
    sold = Counter()
    for r in t.purchase_lines.collect():
        sold[r.ticket_id] += r.qty
    tiers = {r.ticket_id: r for r in t.ticket_tiers.collect()}
    per_event = Counter()
    for tier in tiers.values():
        per_event[tier.event_id] += sold[tier.ticket_id]
    capacity = {r.event_id: r.capacity for r in t.event_listings.collect()}
    rows, given = [], Counter()
    for r in sorted(accepted, key=lambda r: r.request_id):
        free = max(0, min(tiers[r.ticket_id].qty_total - sold[r.ticket_id], capacity[r.event_id] - per_event[r.event_id]))
        given[r.event_id] += 1
        place = given[r.event_id]
        rows.append((r.request_id, r.event_id, r.ticket_id, place <= free, None if place <= free else place - free))
    return rows


def test_seats(spark, base, out_dir):
    t = load_tables(spark, base)
    decided = registration.decide_registrations(t, load_feed(spark, base, "registration_requests"))
    want = seats_by_hand(t, decided.filter("outcome = 'ACCEPTED'").collect())
    assert same_rows(rows_of_spark(jobs.allocate_seats(spark, base, out_dir)), want)
    assert spark.read.parquet(f"{out_dir}/waiting_list.parquet").filter("seated").count() == 0


def test_seats_of_one_hot_event(spark, sf001):
    # Made up: nearly all registrations ask for one event with 700 free seats.
    t = load_tables(spark, sf001)
    tier = t.ticket_tiers.first()
    rows = [(i * 7 % 5003, tier.event_id, tier.ticket_id) for i in range(1, 5000)]
    accepted = spark.createDataFrame(rows, "request_id bigint, event_id bigint, ticket_id bigint")
    t = t.replace(
        ticket_tiers=t.ticket_tiers.withColumn("qty_total", F.lit(10**6).cast("bigint")),
        event_listings=t.event_listings.withColumn("capacity", F.lit(700).cast("bigint")),
        purchase_lines=t.purchase_lines.limit(0),
    )
    got = rows_of_spark(allocate_seats(t, accepted))
    assert same_rows(got, seats_by_hand(t, accepted.collect()))
    assert sum(r[3] for r in got) == 700


def conflicts_by_hand(events) -> list[tuple]:
    rows = []
    for a, b in itertools.combinations(sorted(events, key=lambda e: e.event_id), 2):
        if a.venue is None or b.venue is None or text_key(a.venue) != text_key(b.venue):
            continue
        start, end = max(a.starts_at, b.starts_at), min(a.ends_at, b.ends_at)
        if start < end and a.starts_at < a.ends_at and b.starts_at < b.ends_at:
            rows.append((a.event_id, b.event_id, start, end))
    return rows


def test_venue_conflicts(spark, base):
    t = load_tables(spark, base)
    assert same_rows(rows_of_spark(venue_conflicts(t)), conflicts_by_hand(t.event_listings.collect()))
    # Made up: two venues in three spellings, starts within three weeks and lengths from a second to decades.
    starts = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=(F.col("event_id") * 37 % 500).cast("int"))
    length = F.pow(F.lit(3.0), F.col("event_id") % 20).cast("int")
    crowded = t.event_listings.withColumns({
        "venue": F.element_at(F.array(F.lit("Hall"), F.lit("HÀLL"), F.lit("Lab"), F.lit(None)), (F.col("event_id") % 4 + 1).cast("int")),
        "starts_at": starts,
        "ends_at": starts + F.make_dt_interval(secs=length),
    })
    want = conflicts_by_hand(crowded.collect())
    assert len(want) > 20
    assert same_rows(rows_of_spark(venue_conflicts(t.replace(event_listings=crowded))), want)


def test_cancelled_events(spark, base):
    t = load_tables(spark, base)
    off = {e.event_id for e in t.event_listings.collect() if not e.is_published}
    tiers = {r.ticket_id for r in t.ticket_tiers.collect() if r.event_id in off}
    lines = defaultdict(list)
    for line in t.purchase_lines.collect():
        lines[line.order_id].append(line.ticket_id in tiers)
    emails = {r.order_id: r.email for r in t.purchases.collect()}
    want, statuses = [], {}
    for p in t.payments.collect():
        own, status = lines[p.order_id] if p.order_id in emails else [], p.status
        if own and all(own):
            status = {"SUCCEEDED": "REFUNDED", "PENDING": "FAILED"}.get(status, status)
        statuses[p.payment_id] = status
        if any(own) and p.status in ("SUCCEEDED", "PENDING"):
            want.append((p.payment_id, p.order_id, emails[p.order_id], status, p.amount_cents if status == "REFUNDED" else 0))
    event_ids = t.event_listings.filter("NOT is_published").select("event_id")
    payments, report = cancel_events(t, event_ids)
    assert same_rows(rows_of_spark(report), want) and want
    assert {r.payment_id: r.status for r in payments.collect()} == statuses
    again, repeated = cancel_events(t.replace(payments=payments), event_ids)
    assert repeated.filter("new_status IN ('REFUNDED', 'FAILED')").count() == 0
    assert again.exceptAll(payments).count() == 0


def test_revenue_breakdown(spark, base):
    t = load_tables(spark, base)
    events = {e.event_id: e for e in t.event_listings.collect()}
    sums = defaultdict(lambda: [0, 0, 0])
    sums["", None, None, None]
    for event_id, _, _, starts_at, tickets, cents in admin_report(Snapshot(t)):
        keys = {"org_id": events[event_id].org_id, "venue": events[event_id].venue, "month": starts_at.date().replace(day=1)}
        for n in range(4):
            for chosen in itertools.combinations(keys, n):
                group = sums[(",".join(chosen), *[keys[k] if k in chosen else None for k in keys])]
                group[:] = group[0] + 1, group[1] + tickets, group[2] + cents
    assert same_rows(rows_of_spark(revenue_breakdown(t)), [(*k, *v) for k, v in sums.items()])
    empty = revenue_breakdown(t.replace(event_listings=t.event_listings.limit(0)))
    assert rows_of_spark(empty) == [("", None, None, None, 0, 0, 0)]


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swapped


def test_mistyped_emails(spark):
    # Made-up texts over three letters, so that many are close to each other.
    texts = ["".join(p) for n in range(6) for p in itertools.product("ab\U0001f600", repeat=n)][::2] + ["x" * 300, "x" * 301, "x" * 299 + "y"]
    got = mistyped_emails(spark.createDataFrame([(s,) for s in texts], "email string")).collect()
    want = {frozenset(p) for p in itertools.combinations(texts, 2) if abs(len(p[0]) - len(p[1])) < 2 and one_error(*p)}
    assert len(got) == len(want) and {frozenset(r) for r in got} == want


def test_mistyped_emails_are_not_broadcast(spark):
    # Every text becomes many rows, which planning takes for few.
    plan = mistyped_emails(spark.createDataFrame([("a@example.org",)], "email string"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mistyped_accounts(spark, base):
    accounts = [a for a in load_tables(spark, base).accounts.collect() if a.email is not None]
    want = [
        (a.user_id, b.user_id, a.email, b.email)
        for a, b in itertools.combinations(sorted(accounts, key=lambda a: a.user_id), 2)
        if abs(len(a.email) - len(b.email)) < 2 and one_error(a.email.lower(), b.email.lower())
    ]
    assert same_rows(rows_of_spark(jobs.mistyped_accounts(spark, base)), want)


@pytest.mark.parametrize("percent", [5, 40])
def test_similar_audiences(spark, base, percent):
    t = load_tables(spark, base)
    tiers = {r.ticket_id: r.event_id for r in t.ticket_tiers.collect()}
    events = {e.event_id for e in t.event_listings.collect()}
    buyers = {r.order_id: r.buyer_user_id for r in t.purchases.collect()}
    audience = defaultdict(set)
    for line in t.purchase_lines.collect():
        if tiers.get(line.ticket_id) in events and buyers.get(line.order_id) is not None:
            audience[tiers[line.ticket_id]].add(buyers[line.order_id])
    want = []
    for a, b in itertools.combinations(sorted(audience), 2):
        both, either = len(audience[a] & audience[b]), len(audience[a] | audience[b])
        if 100 * both >= percent * either:
            want.append((a, b, both, either))
    assert same_rows(rows_of_spark(similar_audiences(t, percent)), want)


def _words(text: str) -> list[str]:
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return kept.split()


def test_event_search(spark, base):
    docs = {e.event_id: Counter(_words(f"{e.title} {e.description or ''}")) for e in load_tables(spark, base).event_listings.collect() if e.is_published}
    found_in = Counter(w for d in docs.values() for w in d)
    mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
    got = defaultdict(dict)
    for r in jobs.event_search(spark, base).collect():
        got[r.search_text][r.place] = (r.event_id, r.score)
    titles = {r.title for r in load_feed(spark, base, "event_submissions").collect()} - {None}
    for title in titles:
        scores = {}
        for event_id, d in docs.items():
            for w in set(_words(title)) & d.keys():
                rarity = math.log(1 + (len(docs) - found_in[w] + 0.5) / (found_in[w] + 0.5))
                scores[event_id] = scores.get(event_id, 0) + rarity * 2.2 * d[w] / (d[w] + 0.3 + 0.9 * sum(d.values()) / mean)
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:10]
        assert [got[title][n][0] for n in range(1, len(best) + 1)] == [e for e, _ in best], title
        assert all(math.isclose(got[title][n][1], s) for n, (_, s) in enumerate(best, 1))
        assert len(got[title]) == len(best)


def test_event_search_over_many_tasks(spark, base, monkeypatch):
    """Each task passes on its own best events; together they give the same places."""
    want = {(r.search_text, r.place): (r.event_id, round(r.score, 9)) for r in jobs.event_search(spark, base).collect()}
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 200)
    got = {(r.search_text, r.place): (r.event_id, round(r.score, 9)) for r in jobs.event_search(spark, base).collect()}
    assert got == want


def test_period_statistics(spark, base):
    t = load_tables(spark, base)
    prices_of = defaultdict(list)
    for line in t.purchase_lines.collect():
        prices_of[line.order_id].append(line.unit_price_cents)
    buyers, prices = defaultdict(set), defaultdict(list)
    for p in t.purchases.collect():
        day = p.created_at.date()
        for key in (("month", day.replace(day=1)), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)), ("year", day.replace(month=1, day=1))):
            buyers[key].add(p.buyer_user_id)
            prices[key] += prices_of[p.order_id]
    got = {(r.period_type, r.starts_on): r for r in jobs.period_statistics(spark, base).collect()}
    assert got.keys() == buyers.keys()
    for key, r in got.items():
        exact = len(buyers[key] - {None})
        assert abs(r.approx_buyers - exact) <= max(2, 0.05 * exact)
        for value, share in ((r.median_price_cents, 0.5), (r.p90_price_cents, 0.9)):
            if not prices[key]:
                assert value is None
                continue
            n = len(prices[key])
            assert sum(p < value for p in prices[key]) <= (share + 0.02) * n
            assert sum(p <= value for p in prices[key]) >= (share - 0.02) * n


def test_sign_in_bursts(spark, base, out_dir):
    failed = {r.request_id for r in jobs.sign_in_attempts(spark, base).collect() if r.outcome != "SIGNED_IN"}
    by_email = defaultdict(set)
    for r in load_feed(spark, base, "sign_in_requests").collect():
        if r.request_id in failed and r.email is not None:
            by_email[text_key(r.email)].add((r.requested_at, r.request_id, r.email))
    want = []
    for attempts in by_email.values():
        burst = []
        for attempt in [*sorted(attempts), None]:
            if burst and (attempt is None or attempt[0] - burst[-1][0] > dt.timedelta(hours=6)):
                first = min(burst, key=lambda a: a[1])
                want.append((first[1], first[2], burst[0][0], burst[-1][0], len(burst)))
                burst = []
            burst.append(attempt)
    # Delivered out of order, in small batches and with a stop in between.
    feed_base, chunks = split_feed(base, "sign_in_requests", 4)
    chunks = [pa.concat_tables([c]) for c in reversed(chunks)]
    land(feed_base, "sign_in_requests", chunks, 0, 2)
    assert failed_sign_in_bursts(spark, base, out_dir, feed_base, max_files_per_trigger=1).count() > 0
    land(feed_base, "sign_in_requests", chunks, 2, 4)
    got = failed_sign_in_bursts(spark, base, out_dir, feed_base, max_files_per_trigger=1)
    assert same_rows(rows_of_spark(got), want)
