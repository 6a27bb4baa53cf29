"""Zone-less times keep their wall-clock value whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.functions import labels
from boxoffice.operators.relations import append_rows
from boxoffice.oracles import oracle_queries
from boxoffice.plans import catalog
from boxoffice.schema import PURCHASES
from boxoffice.sources.snapshot import load_tables
from tests.oracle import duck, rows_of_spark, rows_of_sql, same_rows

# 02:30 does not exist in New York on 2024-03-10; 01:30 occurs twice on 2024-11-03.
GAP = dt.datetime(2024, 3, 10, 2, 30, 5)
OVERLAP = dt.datetime(2024, 11, 3, 1, 30, 0)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_and_hours(new_york):
    df = new_york.createDataFrame([(GAP,), (OVERLAP,), (dt.datetime(2024, 3, 5, 0, 7),)], "ts timestamp_ntz")
    ts = F.col("ts")
    rows = df.select(
        *[labels.date_label(ts, s).alias(s) for s in (labels.DATE_SHORT, labels.DATE_LONG, labels.DATE_REPORT, labels.DATE_RECEIPT)],
        labels.hour_of(ts).alias("hour"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Mar 10", "Mar 10 at 02:30 AM", "Mar 10, 2024", "2024-03-10 02:30:05", dt.datetime(2024, 3, 10, 2, 0)),
        ("Nov 03", "Nov 03 at 01:30 AM", "Nov 03, 2024", "2024-11-03 01:30:00", dt.datetime(2024, 11, 3, 1, 0)),
        ("Mar 05", "Mar 05 at 12:07 AM", "Mar 05, 2024", "2024-03-05 00:07:00", dt.datetime(2024, 3, 5, 0, 0)),
    ]


def test_insert_time_is_not_shifted(new_york):
    empty = new_york.createDataFrame([], PURCHASES.struct)
    row = new_york.createDataFrame([(1, None, "a@example.edu")], "order_id bigint, buyer_user_id bigint, email string")
    assert append_rows(empty, "purchases", row, GAP).first().created_at == GAP


def test_cards_match_their_sql_in_another_zone(new_york, sf001):
    got = rows_of_spark(catalog.event_cards(load_tables(new_york, sf001)))
    assert same_rows(got, rows_of_sql(duck(sf001), oracle_queries()["event_cards"]))
