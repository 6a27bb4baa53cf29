"""Each library job with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from boxoffice import jobs
from boxoffice.oracles import oracle_queries
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

SQL = oracle_queries()
NAMES = sorted(SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_sql(duck(base), SQL[name])
    assert same_rows(got, want), diff(got, want)
