"""Run one job from the command line.

    python -m boxoffice JOB TABLES_FOLDER [--out FOLDER] [--show N]

JOB is any function of :mod:`boxoffice.jobs` that needs only the tables
folder.  The result is written as Parquet to ``--out`` or, without it,
its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from boxoffice import jobs


def runnable_jobs() -> dict:
    found = {}
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"):
            required = [
                p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty
            ]
            if len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="python -m boxoffice", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"boxoffice-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
