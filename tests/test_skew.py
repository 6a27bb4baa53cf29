"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from boxoffice import jobs
from boxoffice.oracles import oracle_queries
from boxoffice.operators.relations import look_up
from boxoffice.plans import registration
from boxoffice.schema import SNAPSHOT
from boxoffice.sources.snapshot import load_feed, load_tables, table_path
from tests.oracle import duck, rows_of_spark, rows_of_sql, same_rows
from tests.sequential_model import register_one_by_one
from tests.test_registration import _model_inputs
from tests.test_revenue_reports import Snapshot, admin_report


def _write_tables(tables: dict, extra: dict | None = None) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in {**tables, **(extra or {})}.items():
        df.write.parquet(table_path(folder, name))
    return folder


def test_hot_tier_reports_match_sql(spark, sf001):
    # Made-up skew: every third purchase line is moved onto the first tier.
    t = load_tables(spark, sf001)
    hot = t.ticket_tiers.agg(F.min("ticket_id")).first()[0]
    lines = t.purchase_lines.withColumn(
        "ticket_id", F.when(F.col("order_item_id") % 3 == 0, F.lit(hot)).otherwise(F.col("ticket_id"))
    )
    tables = {name: (lines if name == "purchase_lines" else df) for name, df in t.items()}
    folder = _write_tables(tables)
    con = duck(folder)
    sql = oracle_queries()
    for name in ("oversold_tiers", "tier_price_drift", "registration_counts"):
        got = rows_of_spark(getattr(jobs, name)(spark, folder))
        assert same_rows(got, rows_of_sql(con, sql[name])), name
    skewed = load_tables(spark, folder)
    assert rows_of_spark(jobs.admin_revenue_report(spark, folder)) == admin_report(Snapshot(skewed))


def test_hot_student_registration_equals_one_by_one(spark, sf001):
    # Made-up skew: a third of the requests come from one new student id with one email.
    t = load_tables(spark, sf001)
    requests = load_feed(spark, sf001, "registration_requests")
    hot = requests.withColumn("hot", F.col("request_id") % 3 == 0).select(
        "request_id", "requested_at", "received_at", "event_id",
        F.when(F.col("hot"), F.lit("Hot Student")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(F.col("hot"), F.lit("hot@example.edu")).otherwise(F.col("email")).alias("email"),
        F.when(F.col("hot"), F.lit("999999999")).otherwise(F.col("student_id")).alias("student_id"),
        "payment_method",
    )
    done = registration.register_attendees(t, hot)
    got = sorted(tuple(r) for r in registration.outcomes_of(done.decisions).collect())
    rows = register_one_by_one(**_model_inputs(t, hot))
    want = sorted(tuple(r[c] for c in registration.OUTCOME_COLUMNS) for r in rows)
    assert got == want


def test_hot_key_duplicates_are_all_reported(spark, sf001):
    # Made-up skew: a third of the accounts share one email (in varying case).
    t = load_tables(spark, sf001)
    accounts = t.accounts.withColumn(
        "email",
        F.when(F.col("user_id") % 3 == 0, F.when(F.col("user_id") % 2 == 0, "Dup@Example.edu").otherwise("dup@example.edu"))
        .otherwise(F.col("email")),
    )
    tables = {s.name: (accounts if s.name == "accounts" else getattr(t, s.name)) for s in SNAPSHOT}
    folder = _write_tables(tables)
    got = rows_of_spark(jobs.unique_violations(spark, folder))
    want = rows_of_sql(duck(folder), oracle_queries()["unique_violations"])
    assert same_rows(got, want)
    n_hot = accounts.filter(F.col("user_id") % 3 == 0).count()
    assert sum(1 for r in got if r[1] == "email" and r[3] >= n_hot) == n_hot


def test_hot_event_and_missing_keys_are_spread(spark, sf001):
    # Made-up skew: nearly all requests ask for one event, and most have no student id and no email.
    t = load_tables(spark, sf001)
    event = t.ticket_tiers.agg(F.min("event_id")).first()[0]
    keyless = F.col("request_id") % 4 != 0
    requests = load_feed(spark, sf001, "registration_requests").withColumns({
        "event_id": F.when(F.col("request_id") % 50 != 0, F.lit(event)).otherwise(F.col("event_id")),
        "email": F.when(~keyless, F.col("email")),
        "student_id": F.when(~keyless, F.col("student_id")),
    })
    done = registration.register_attendees(t, requests)
    got = sorted(tuple(r) for r in registration.outcomes_of(done.decisions).collect())
    rows = register_one_by_one(**_model_inputs(t, requests))
    assert got == sorted(tuple(r[c] for c in registration.OUTCOME_COLUMNS) for r in rows)

    # Requests without a key are dealt over all tasks of the lookup's shuffle.
    known = t.accounts.groupBy("email").agg(F.min("user_id").alias("user_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = look_up(requests.dropDuplicates(["request_id"]), known, ["email"])
        sizes = [r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
