"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from boxoffice.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def best(scores: dict[int, int], k: int = 5) -> list[tuple[int, int]]:
    return sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]


def every_pair(rows: dict[int, tuple[int, list[int]]]) -> set[tuple]:
    found = set()
    for anchor in (i for i in rows if i % 10 == 0):
        label, own = rows[anchor]
        scores = {i: sum(a * b for a, b in zip(own, v, strict=False)) for i, (_, v) in rows.items() if i != anchor}
        for positive, top in best({i: s for i, s in scores.items() if rows[i][0] == label}):
            fits = {i: s for i, s in scores.items() if rows[i][0] != label and 80 * top <= 100 * s <= 100 * top}
            found |= {(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(best(fits), 1)}
    return found


def test_equals_scoring_every_pair(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(0, 0.1, (6, 40))
    rows = [(i, int(i % 4), [float(x) for x in centres[i % 6] + chance.normal(0, 0.03, 40)], "x") for i in range(500)]
    # Ties, short and empty vectors, one of great length, and rows that take no part.
    rows += [(500 + i, 1 + i, rows[7][2], "x") for i in range(9)] + [(600, 1, rows[9][2][:13], "x"), (601, 2, [], "x")]
    rows += [(610, 2, [2.0**45] * 3, "x"), (620, 0, [0.0] * 40, None)]
    usable = {i: (label, [int(256 * x // 1) for x in v]) for i, label, v, _ in rows}
    rows += [(700, None, rows[0][2], "x"), (710, 1, None, "x"), (720, 1, [1.0, None], "x"), (730, 1, [math.nan], "x"), (740, 1, [math.inf], "x")]
    rows += [(None, 1, [1.0], "x"), rows[20], (21, 9, [9.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=100, block_anchors=20).collect()]
    want = every_pair(usable)
    assert len(want) > 500 and len(got) == len(want)
    assert set(got) == want
    assert {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == want


def test_without_rows_anchors_or_positives(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
