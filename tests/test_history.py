"""Snapshot comparison and prices over time against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.plans import history
from boxoffice.schema import SNAPSHOT
from boxoffice.sources.snapshot import load_tables
from tests.oracle import rows_of_spark, same_rows


def earlier(t):
    """A made-up earlier state: some payments open, some orders and events not there yet, one tier extra."""
    paid_later = (F.col("payment_id") % 5 == 0) & (F.col("status") == "SUCCEEDED")
    extra = t.ticket_tiers.limit(1).withColumn("ticket_id", F.lit(10**9).cast("bigint"))
    return t.replace(
        payments=t.payments.withColumn("status", F.when(paid_later, "PENDING").otherwise(F.col("status"))),
        purchases=t.purchases.filter("order_id % 7 != 0"),
        event_listings=t.event_listings.filter("event_id % 11 != 0").withColumn("venue", F.when(F.col("event_id") % 3 == 0, F.col("venue"))),
        ticket_tiers=t.ticket_tiers.unionByName(extra),
    )


def changes_by_hand(old: list, new: list, spec) -> list[tuple]:
    gone, came = Counter(map(tuple, old)), Counter(map(tuple, new))
    gone, came = gone - came, came - gone
    at = [spec.column_names.index(c) for c in spec.primary_key]
    by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((gone, came)):
        for row in rows.elements():
            key = tuple(row[i] for i in at)
            by_key[(key, side if None in key else None)][side].append(row)
    found = []
    for (key, _), (a, b) in by_key.items():
        columns = None
        if len(a) == len(b) == 1:
            columns = tuple(c for c, x, y in zip(spec.column_names, a[0], b[0], strict=True) if x != y)
        change = "UPDATED" if a and b else "DELETED" if a else "INSERTED"
        found.append((spec.name, None if None in key else ",".join(map(str, key)), change, columns, len(a), len(b)))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_between_snapshots(spark, request, folder, out_dir):
    base = request.getfixturevalue(folder)
    t = load_tables(spark, base)
    before = earlier(t)
    got = rows_of_spark(jobs.snapshot_changes(spark, base, before, out_dir))
    want = [r for s in SNAPSHOT for r in changes_by_hand(getattr(before, s.name).collect(), getattr(t, s.name).collect(), s)]
    assert {r[2] for r in want} == {"INSERTED", "DELETED", "UPDATED"}
    assert same_rows(got, want)


def test_repeated_rows_and_missing_keys(spark):
    # Made-up rows: copies that come and go, a key held twice, and rows without a key.
    spec = next(s for s in SNAPSHOT if s.name == "organizations")
    old = [(1, "A"), (1, "A"), (2, "B"), (None, "X"), (None, "Y"), (3, None), (4, "same")]
    new = [(1, "A"), (2, "B"), (2, "C"), (None, "Z"), (3, "named"), (4, "same")]
    frames = [spark.createDataFrame(rows, spec.struct) for rows in (old, new)]
    images = history.changed_images(*frames)
    assert same_rows(rows_of_spark(history.row_changes(images, spec)), changes_by_hand(old, new, spec))
    assert history.changed_images(frames[0], frames[0]).isEmpty()
    assert history.changed_images(frames[0].limit(0), frames[1]).filter("image = 'old'").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_at_purchase(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = load_tables(spark, base)
    times = sorted(r.created_at for r in t.purchases.select("created_at").dropna().collect())
    # Made-up price changes. The second snapshot lacks some tiers; its time equals that of an order.
    cheaper = t.ticket_tiers.withColumn("price_cents", F.col("price_cents") - 100)
    fewer = t.ticket_tiers.filter("ticket_id % 4 != 0")
    dated = [(times[len(times) // 2], fewer), (times[len(times) // 5], cheaper), (times[-1] + dt.timedelta(days=1), cheaper)]
    prices = []
    for at, tiers in sorted(dated, key=lambda d: d[0]):
        lowest = {}
        for r in tiers.filter("price_cents IS NOT NULL").collect():
            lowest[r.ticket_id] = min(r.price_cents, lowest.get(r.ticket_id, r.price_cents))
        prices.append((at, lowest))
    orders = defaultdict(list)
    for r in t.purchases.collect():
        orders[r.order_id].append(r.created_at)
    want = []
    for line in t.purchase_lines.collect():
        for at in orders[line.order_id] if line.order_id is not None else []:
            valid = [lowest for since, lowest in prices if at is not None and since <= at]
            listed = valid[-1].get(line.ticket_id) if valid and line.ticket_id is not None else None
            diff = None if listed is None or line.unit_price_cents is None else line.unit_price_cents - listed
            want.append((line.order_item_id, line.ticket_id, at, line.unit_price_cents, listed, diff))
    got = rows_of_spark(jobs.price_at_purchase(spark, base, dated))
    assert any(r[4] is None for r in want) and any(r[4] is not None for r in want)
    assert same_rows(got, want)
