"""Reference SQL of the queries, for checking the Spark plans with DuckDB.

Each ``plans/sql/<query>.sql`` (``streaming/sql/`` for the streams)
states a query's result directly over the tables registered as views
under their own names, written from the query's definition rather than
from the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    found = {}
    for package in ("boxoffice.plans", "boxoffice.streaming"):
        folder = resources.files(package).joinpath("sql")
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
