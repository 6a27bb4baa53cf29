"""The command-line runner lists the table-folder jobs and writes a result."""

from __future__ import annotations

import tempfile

from boxoffice.__main__ import main, runnable_jobs
from tests.oracle import rows_of_spark, same_rows


def test_runner_offers_every_table_folder_job():
    names = set(runnable_jobs())
    assert {"admin_revenue_report", "register_attendees", "clean_snapshot", "order_actions_stream"} <= names
    # Jobs that need request rows or keys built by the caller are not offered.
    assert not names & {"onboard_organizations", "resolve_principals", "delete_users", "insert_by_lookup"}


def test_runner_writes_the_result(spark, sf001):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/catalog"
    main(["event_catalog", sf001, "--out", out])
    from boxoffice import jobs

    assert same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(jobs.event_catalog(spark, sf001)))
