"""Connected components of large edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage


def _stars(edges: DataFrame, *, large: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest id among them and the node itself.

    The large form moves the neighbours with larger ids, the small form those with smaller ones.
    The minima are stored before the join, so that adaptive execution can split a hub's rows.
    """
    pairs = edges.union(edges.select("b", "a")).toDF("node", "near") if large else edges.toDF("node", "near")
    least = stage(pairs.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("top")))
    hung = pairs.where("near > node") if large else pairs
    moved = hung.join(least, "node").select(F.col("near").alias("a"), F.col("top").alias("b"))
    if not large:
        moved = moved.union(least.select("node", "top"))
    return moved.where("a != b").distinct()


#: Edges that a task joins up at a time.
EDGES_AT_ONCE = 1 << 18


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges by stars: every id hangs on the smallest one that the task's edges join it with."""

    def stars(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        top: dict[int, int] = {}

        def find(node: int) -> int:
            root = node
            while (above := top.setdefault(root, root)) != root:
                root = above
            while top[node] != root:
                top[node], node = root, top[node]
            return root

        for a, b in edges:
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
        hung = [(node, find(node)) for node in top]
        ends = zip(*[pair for pair in hung if pair[0] != pair[1]], strict=True) if hung else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in ends], ["a", "b"])

    held: list[tuple[int, int]] = []
    for batch in batches:
        held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
        if len(held) >= EDGES_AT_ONCE:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def _finished(edges: DataFrame) -> bool:
    """Whether every id hangs on one other, which itself hangs on none."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where(F.col("hangs") + F.col("holds") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in `edges` (a, b): component is the smallest id reachable.

    Each task first joins up the edges it holds. Where components span tasks, large and small stars
    take turns, which keeps connectivity and turns every component into one star in a number of
    rounds that grows with the logarithm of its size.
    """
    edges = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).where("a != b")
    edges = stage(edges.mapInArrow(_joined_up, "a long, b long"))
    while not _finished(edges):
        edges = _stars(stage(_stars(edges.distinct(), large=True)), large=False)
        edges = stage(edges.mapInArrow(_joined_up, "a long, b long"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
