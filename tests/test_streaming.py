"""Stream jobs give the batch answer whatever the batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from boxoffice.plans import registration
from boxoffice.sources.snapshot import load_feed, load_tables, table_path
from boxoffice.streaming import actions as stream_actions
from boxoffice.streaming import counts as stream_counts
from boxoffice.streaming import registration as stream_registration
from tests.oracle import duck, rows_of_spark, rows_of_sql, same_rows
from tests.sequential_model import other_references, register_one_by_one
from tests.test_registration import _dicts


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_feed(base: str, name: str, parts: int, replays: int = 5) -> tuple[str, list[pa.Table]]:
    """The feed in arrival order cut into ``parts`` files; the last part also
    repeats a few earlier rows, as a replaying sender would."""
    table = pq.read_table(table_path(base, name))
    order = "received_at" if "received_at" in table.column_names else "requested_at"
    table = table.sort_by([(order, "ascending"), ("request_id", "ascending")])
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], table.slice(0, replays)])
    return _scratch(), chunks


def land(feed_base: str, name: str, chunks: list[pa.Table], start: int, stop: int) -> None:
    folder = f"{feed_base}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], f"{folder}/part-{i:05d}.parquet")


def test_counts_stream_survives_restart(spark, sf001):
    feed_base, chunks = split_feed(sf001, "registration_requests", 4)
    out = _scratch()
    land(feed_base, "registration_requests", chunks, 0, 2)
    stream_counts.registration_counts_stream(spark, sf001, out, feed_base=feed_base)
    land(feed_base, "registration_requests", chunks, 2, 4)
    got = stream_counts.registration_counts_stream(spark, sf001, out, feed_base=feed_base, max_files_per_trigger=1)
    sql = open("boxoffice/streaming/sql/registration_counts_stream.sql").read()
    assert same_rows(rows_of_spark(got), rows_of_sql(duck(sf001), sql))


def test_actions_stream_survives_restart(spark, sf001):
    feed_base, chunks = split_feed(sf001, "order_actions", 3)
    out = _scratch()
    land(feed_base, "order_actions", chunks, 0, 1)
    stream_actions.order_actions_stream(spark, sf001, out, feed_base=feed_base, max_files_per_trigger=1)
    land(feed_base, "order_actions", chunks, 1, 3)
    got = stream_actions.order_actions_stream(spark, sf001, out, feed_base=feed_base, max_files_per_trigger=1)
    sql = open("boxoffice/plans/sql/apply_payment_actions.sql").read()
    assert same_rows(rows_of_spark(got), rows_of_sql(duck(sf001), sql))
    outcomes = stream_actions.action_outcomes_so_far(spark, out)
    assert outcomes.count() == outcomes.select("request_id").distinct().count()
    assert outcomes.count() == load_feed(spark, sf001, "order_actions").select("request_id").distinct().count()


def _model_in_arrival_order(spark, base):
    t = load_tables(spark, base)
    rows = register_one_by_one(
        accounts=_dicts(t.accounts), events=_dicts(t.event_listings), tiers=_dicts(t.ticket_tiers),
        purchases=_dicts(t.purchases), lines=_dicts(t.purchase_lines),
        requests=_dicts(load_feed(spark, base, "registration_requests")),
        order=lambda r: (r["received_at"], r["request_id"]),
        **other_references(t),
    )
    return sorted(tuple(r[c] for c in registration.OUTCOME_COLUMNS) for r in rows)


def test_registration_stream_equals_arrival_order(spark, sf001):
    feed_base, chunks = split_feed(sf001, "registration_requests", 3)
    out = _scratch()
    land(feed_base, "registration_requests", chunks, 0, 2)
    stream_registration.register_attendees_stream(spark, sf001, out, feed_base=feed_base)
    land(feed_base, "registration_requests", chunks, 2, 3)
    got = stream_registration.register_attendees_stream(spark, sf001, out, feed_base=feed_base)
    got_rows = sorted(tuple(r) for r in got.collect())
    assert got_rows == _model_in_arrival_order(spark, sf001)
    # Arrival order differs from request order, so the outcomes differ from the batch job's.
    assert len(got_rows) == len({r[0] for r in got_rows})


def test_registration_stream_in_one_batch(spark, sf001, odd):
    for base in (sf001, odd):
        out = _scratch()
        got = stream_registration.register_attendees_stream(spark, base, out)
        assert sorted(tuple(r) for r in got.collect()) == _model_in_arrival_order(spark, base)


def test_arrivals_are_handled_by_number(spark, sf001, monkeypatch):
    decide, kinds = stream_registration.register_attendees, []

    def watched(tables, batch, seq):
        kinds.append(batch.select(seq.alias("seq")).dtypes)
        return decide(tables, batch, seq=seq)

    monkeypatch.setattr(stream_registration, "register_attendees", watched)
    stream_registration.register_attendees_stream(spark, sf001, _scratch())
    assert kinds == [[("seq", "bigint")]]
