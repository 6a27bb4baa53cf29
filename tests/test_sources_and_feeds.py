"""Typed loading, feed landing and the approximate registrant counts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.schema import SNAPSHOT
from boxoffice.sources.snapshot import SchemaMismatch, load_tables, read_table, table_path
from tests.oracle import duck


def test_snapshot_counts_match_files(spark, sf001):
    got = {r.table_name: r.rows for r in jobs.load_ticketing_snapshot(spark, sf001).collect()}
    con = duck(sf001)
    want = {s.name: con.execute(f"SELECT COUNT(*) FROM {s.name}").fetchone()[0] for s in SNAPSHOT}
    assert got == want


def _copy_with(base: str, name: str, change) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = change(pq.read_table(table_path(base, name)))
    pq.write_table(table, table_path(folder, name))
    return folder


def test_missing_column_names_table_and_column(spark, sf001):
    folder = _copy_with(sf001, "payments", lambda t: t.drop_columns(["status"]))
    with pytest.raises(SchemaMismatch, match="payments: column status is missing"):
        read_table(spark, folder, "payments")


def test_other_type_names_table_and_column(spark, sf001):
    def as_text(t: pa.Table) -> pa.Table:
        i = t.column_names.index("qty")
        return t.set_column(i, "qty", t.column("qty").cast(pa.string()))

    folder = _copy_with(sf001, "purchase_lines", as_text)
    with pytest.raises(SchemaMismatch, match="purchase_lines: column qty is string, declared bigint"):
        read_table(spark, folder, "purchase_lines")


def test_text_is_not_altered(spark, odd):
    t = load_tables(spark, odd)
    con = duck(odd)
    want = sorted(r[0] for r in con.execute("SELECT title FROM event_listings WHERE title IS NOT NULL").fetchall())
    assert sorted(r.title for r in t.event_listings.filter(F.col("title").isNotNull()).collect()) == want
