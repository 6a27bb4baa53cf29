"""Seeded random form texts: the Spark parsers agree with Python's own parsers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from boxoffice.functions.parsing import parse_event_time, parse_price_cents, parse_quantity
from tests.test_submissions import _in_long, py_price, py_quantity, py_start

NUMBER_CHARS = "0123456789_.eE+- \n\u00a0\u2003"


def _numbers(rng: random.Random, n: int) -> list[str]:
    texts = set()
    while len(texts) < n:
        texts.add("".join(rng.choice(NUMBER_CHARS) for _ in range(rng.randint(0, 7))))
    return sorted(texts)


def _times(rng: random.Random, n: int) -> list[str]:
    texts = set()
    while len(texts) < n:
        year = rng.choice(["2024", "999", "20245", "0000"])
        month = rng.choice(["3", "03", "12", "13", "0", ""])
        day = rng.choice(["5", "05", "29", "30", "31", "32"])
        hour = rng.choice(["0", "9", "09", "23", "24"])
        minute = rng.choice(["0", "07", "59", "60"])
        second = rng.choice(["0", "00", "59", "60", "61"])
        sep = rng.choice(["T", " ", "  ", "\t", "T ", "\u00a0"])
        tail = (f":{second}" if rng.random() < 0.5 else "") + rng.choice(["", "", "", "\n"])
        texts.add(f"{year}-{month}-{day}{sep}{hour}:{minute}{tail}")
    return sorted(texts)


def test_numbers_match_python(spark):
    texts = _numbers(random.Random(20240305), 2500)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_price_cents(F.col("s")).alias("p"), parse_quantity(F.col("s")).alias("q")).collect()
    for r in got:
        assert r.p == _in_long(py_price(r.s)), repr(r.s)
        assert r.q == _in_long(py_quantity(r.s)), repr(r.s)


def test_times_match_python(spark):
    texts = _times(random.Random(7), 1500)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_event_time(F.col("s")).alias("ts")).collect():
        assert r.ts == py_start(r.s), repr(r.s)


def test_very_long_numbers_never_fail_a_job(spark):
    rng = random.Random(5)
    long = ["9" * 1_000_000, "1_" * 500_000 + "1", "0" * 5_000 + "12", "1." + "5" * 100_000, "1e" + "9" * 5_000, "_" * 9_000, "7" * 5_000 + "x"]
    long += ["_".join("".join(rng.choices("0123456789", k=rng.randint(1, 40))) for _ in range(2_000)) for _ in range(20)]
    rows = spark.createDataFrame([(t,) for t in long], "s string")
    got = rows.select(parse_price_cents(F.col("s")), parse_quantity(F.col("s"))).collect()
    assert [tuple(r) for r in got[:7]] == [(None, None), (None, None), (1200, 12), (155, None), (None, None), (None, None), (None, None)]
    assert all(tuple(r) == (None, None) for r in got[7:])
