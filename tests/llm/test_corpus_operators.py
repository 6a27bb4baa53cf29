"""Search, sharding, classification and near duplicates against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from boxoffice.llm import near_dedup, quality_classifier, sharding, topk_search
from boxoffice.operators.components import connected_components


def test_exact_search(spark):
    chance = np.random.default_rng(1)
    rows = [(i, [float(x) for x in chance.normal(0, 0.05, 12)], "x") for i in range(300)]
    rows += [(400, rows[3][1], "x"), (401, rows[3][1], "x"), (402, None, "x"), (403, [1.0, None], "x"), (404, [math.nan, 1.0], "x"), (405, [math.inf], "x"), (406, [], "x")]
    rows += [rows[0], (None, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = topk_search.top_k(table, F.col("vec_id") % 20 == 0, k=5, block_rows=64).collect()
    levels = {i: np.floor(64 * np.pad(np.array(v), (0, 12 - len(v)))).astype(int) for i, v, _ in rows if i is not None and v is not None and i not in (403, 404, 405)}
    want = set()
    for query in (i for i in levels if i % 20 == 0):
        best = sorted((-int(levels[query] @ v), i) for i, v in levels.items() if i != query)[:5]
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)
    assert topk_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_exact_search_with_large_components(spark):
    rows = [(i, [float(i * 2**20), float(-i), 2.0**21 if i % 2 else 0.5]) for i in range(12)] + [(20, [2.0**26 + 1, 1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id): r.score for r in topk_search.top_k(table, F.col("vec_id") >= 0, k=12).collect()}
    levels = {i: [int(64 * x // 1) for x in v] for i, v in rows}
    assert got == {(i, j): sum(a * b for a, b in zip(levels[i], levels[j], strict=True)) for i in levels for j in levels if i != j}
    beyond = spark.createDataFrame([(0, [2.0**60]), (1, [2.0**60])], table.schema)
    with pytest.raises(PythonException, match="OverflowError"):
        topk_search.top_k(beyond, F.lit(True)).collect()


def test_shards_are_even_and_stable(spark, odd_docs, tmp_path):
    names = [f"s{i}" for i in range(10)]
    before = np.array(names)[sharding.fill_slots(names, 5003)]
    sizes = np.unique(before, return_counts=True)[1]
    assert sizes.max() - sizes.min() <= 1
    assert (before == np.array(names[::-1])[sharding.fill_slots(names[::-1], 5003)]).all()
    after = np.array(names[:-1])[sharding.fill_slots(names[:-1], 5003)]
    assert (before != after)[before != "s9"].mean() < 0.1
    placed = sharding.assign_shards(odd_docs, names, ["lang", "doc_id"], size=5003)
    assert placed.count() == odd_docs.count()
    assert placed.groupBy("lang", "doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sharding.write_shards(odd_docs.withColumn("shard", F.lit(1)), str(tmp_path / "out"), names, ["doc_id"], size=5003)
    assert spark.read.parquet(str(tmp_path / "out")).count() == odd_docs.count()


def test_classifier_on_held_out_rows(spark, odd_docs):
    chance = random.Random(2)
    words = [a + b for a in ("ba", "de", "lo", "mi") for b in ("ra", "ton", "ku", "sel")]
    clean = lambda: " ".join(chance.choices(words, k=40)).capitalize() + "."
    poor = lambda: " | ".join(chance.choices(words, k=40)).upper()
    rows = [(i, clean() if i % 3 else poor()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality_classifier.train(docs, labels, F.col("doc_id") < 200)
    got = {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300))
    odd = quality_classifier.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.keep_good(docs, model, 0.7).count() == 200
    untrained = quality_classifier.train(docs, labels.limit(0), F.lit(True))
    assert quality_classifier.score(docs, untrained).first().score == 0.5


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(sets: dict[int, frozenset]) -> dict[int, int]:
    top = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if top[j] < top[i] and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    top[i], changed = top[j], True
    return top


def test_near_duplicates(spark, odd_docs):
    chance = random.Random(6)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    shared = [word() for _ in range(60)]
    texts = [None, "", "One two", "one TWO", " \n"]
    for _ in range(25):
        base = [word() for _ in range(chance.randint(20, 80))]
        texts.append(" ".join(base))
        for _ in range(chance.choice([0, 1, 4])):
            edited = list(base)
            for _ in range(chance.randint(0, 3)):
                edited[chance.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
        texts.append(" ".join(base[:20] + shared))
    # A chain whose ends are unlike each other, and a large group of copies with one change each.
    chain = [word() for _ in range(200)]
    texts += [" ".join(chain[i * 12 : i * 12 + 120]) for i in range(6)]
    texts += [" ".join([*chain[:60], word()]) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = groups(sets)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    assert near_dedup.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_documents_that_share_a_passage(spark):
    # Made-up words. All texts share 140 of 178 shingles (similarity 0.65), each two of a pair 156 (0.78).
    fresh = (f"w{i}" for i in range(10**6))
    words = lambda n: [next(fresh) for _ in range(n)]
    passage, texts = words(144), []
    for _ in range(1500):
        own = words(16)
        texts += [" ".join(passage + own + words(22)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_components_of_a_long_path(spark):
    order = random.Random(7).sample(range(1000), 300)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(2000, 2001)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(order, min(order)) | {2000: 2000, 2001: 2000}
