"""Hard negatives for training embeddings: the most similar vectors that carry another label.

For each anchor, its best vectors of the same label are its positives. A positive's hard negatives
are the best vectors of other labels whose score lies between a share of the positive's score and
that score itself.

Every vector is cut into segments, and each segment's mean and deviation are stored with it. For
segments of n components, n * (mean * mean +- deviation * deviation) bounds the inner product, by the
Cauchy-Schwarz inequality. A search drops all vectors whose bound shows that they can't be among the
results, looks at the others in finer segments, and scores exactly only what is left. The filter
never changes the result.

Anchors and vectors are dealt to blocks, and each task searches one block of vectors for one block
of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.integer_vectors import dense, fitting, products, widest
from boxoffice.sources.sink import stage

#: Components of a segment on each level of the filter, from coarse to fine.
SEGMENTS = {"coarse": 16, "fine": 4}
#: A task searches at most this many vectors for this many anchors.
BLOCK_ROWS = 65_536
BLOCK_ANCHORS = 16_384


def summarise(vectors: np.ndarray, length: int) -> np.ndarray:
    """Mean and deviation of each segment of `length` components, in turns, times the root of the length."""
    segments = -(-vectors.shape[1] // length)
    cut = np.pad(vectors, ((0, 0), (0, segments * length - vectors.shape[1]))).reshape(len(vectors), segments, length)
    both = np.stack([cut.mean(axis=2), cut.std(axis=2)], axis=2) * length**0.5
    return both.reshape(len(vectors), 2 * segments)


class Block:
    """Vectors of one block, with the summaries of their segments."""

    def __init__(self, rows: pa.Table, widths: dict[str, int]):
        self.ids, self.labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        self.vectors = dense(rows["vector"], widths["vector"])
        self.levels = [dense(rows[name], widths[name]) for name in SEGMENTS]
        self.norms = np.sqrt((self.levels[0] ** 2).sum(axis=1))


def bounds(block: Block, level: int, rows: np.ndarray, anchors: Block, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of an anchor's scores with some rows, a little wide for rounding."""
    stored, own = block.levels[level][rows], anchors.levels[level][i]
    centre, reach = stored[:, ::2] @ own[::2], stored[:, 1::2] @ own[1::2]
    reach += 1e-9 * block.norms[rows] * anchors.norms[i] + 1e-6
    return centre - reach, centre + reach


def _kth_best(values: np.ndarray, k: int) -> float:
    return -np.inf if len(values) < k else np.partition(values, len(values) - k)[len(values) - k]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    near = np.flatnonzero(scores >= _kth_best(scores, k))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def best_of_label(anchors: Block, i: int, block: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best other vectors with the anchor's label."""
    rows = np.flatnonzero((block.labels == anchors.labels[i]) & (block.ids != anchors.ids[i]))
    for level in range(len(block.levels)):
        low, high = bounds(block, level, rows, anchors, i)
        rows = rows[high >= _kth_best(low, k)]
    scores = products(block.vectors[rows], anchors.vectors[i])
    best = _first(block.ids[rows], scores, k)
    return block.ids[rows[best]], scores[best]


def best_below(
    anchors: Block, i: int, block: Block, tops: list[int], share: int, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each score in `tops`: it, and (ids, scores) of the k best of other labels from `share` percent of it up to it."""
    floors = [-(-share * top // 100) for top in tops]
    rows = np.flatnonzero(block.labels != anchors.labels[i])
    for level in range(len(block.levels)):
        low, high = bounds(block, level, rows, anchors, i)
        wanted = np.zeros(len(rows), bool)
        for top, floor in zip(tops, floors, strict=True):
            # Vectors that are sure to lie in the range set the score that others have to reach.
            sure = low[(low >= floor) & (high <= top)]
            wanted |= (low <= top) & (high >= max(floor, _kth_best(sure, k)))
        rows = rows[wanted]
    scores, ids = products(block.vectors[rows], anchors.vectors[i]), block.ids[rows]
    for top, floor in zip(tops, floors, strict=True):
        fits = np.flatnonzero((scores >= floor) & (scores <= top))
        best = fits[_first(ids[fits], scores[fits], k)]
        yield top, ids[best], scores[best]


def _prepare(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole-numbered vectors with their summaries; rows with unusable vectors are left out."""
        for batch in batches:
            vectors = batch.column(3)
            levels = np.floor(scale * dense(vectors, widest(vectors)))
            usable = np.isfinite(levels).all(axis=1)
            batch, levels = batch.filter(pa.array(usable)), levels[usable]
            columns = [levels] + [summarise(levels, length) for length in SEGMENTS.values()]
            lists = [pa.array(list(c), pa.list_(pa.float64())) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], ["id", "label", "asks", "vector", *SEGMENTS])

    return run


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives of each positive of every row that `is_anchor` selects.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Scores are
    inner products of floor(scale * component), compared as whole numbers; higher ones come first,
    ties by smaller id. A negative's score is at least `share` percent of its positive's and at most
    equal to it, so positives with negative scores have none.

    Rows with a null id or label, and vectors that are null or hold a null or non-finite component,
    take no part. Vectors of different length are compared over the dimensions they share. Rows that
    repeat an id count once, with the smallest label and vector. Other columns are not read. A score
    beyond 64 bits among the positives' ends the job with an error.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    lists = ", ".join(f"{name} array<double>" for name in ("vector", *SEGMENTS))
    items = stage(rows.mapInArrow(_prepare(scale), f"id long, label long, asks boolean, {lists}"))
    widths = {name: F.max(F.size(name)).alias(name) for name in ("vector", *SEGMENTS)}
    found = items.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors"), *widths.values()).first()
    width = {name: found[name] or 0 for name in widths}
    if items.groupBy("id").count().where("count > 1").head(1):
        first = F.min(F.struct("label", "vector", *SEGMENTS, "asks")).alias("first")
        items = stage(items.groupBy("id").agg(first).select("id", "first.*"))

    # Every core gets a block, and no block grows beyond its size.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, -(-found.rows // block_rows), min(cores, found.rows // 1_024))
    anchor_blocks = max(1, -(-found.anchors // block_anchors))

    def dealt(rows: DataFrame, blocks: int, own: str, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every.alias(other))

    keys = ("anchor_block", "row_block")
    anchors = items.where("asks").drop("asks")
    held = dealt(items.drop("asks"), row_blocks, "row_block", "anchor_block", anchor_blocks).groupBy(*keys)

    def search_positives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        results = []
        if len(asked) and len(rows):
            mine, block = Block(asked, width), Block(rows, width)
            for i, anchor in enumerate(mine.ids):
                ids, scores = best_of_label(mine, i, block, positives)
                results.append((np.full(len(ids), anchor), ids, fitting(scores)))
        return _table(["anchor_id", "positive_id", "positive_score"], results)

    def search_negatives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        results = []
        if len(asked) and len(rows):
            mine, block = Block(asked, width), Block(rows, width)
            for i, tops in enumerate(asked["tops"].to_pylist()):
                for top, ids, scores in best_below(mine, i, block, tops, share, negatives):
                    results.append((np.full(len(ids), mine.ids[i]), np.full(len(ids), top), ids, scores))
        return _table(["anchor_id", "positive_score", "negative_id", "negative_score"], results)

    def best(rows: DataFrame, by: list[str], score: str, id_: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), id_))
        return rows.withColumn("rank", place).where(F.col("rank") <= k)

    asked = dealt(anchors, anchor_blocks, "anchor_block", "row_block", row_blocks).groupBy(*keys)
    partial = asked.cogroup(held).applyInArrow(search_positives, "anchor_id long, positive_id long, positive_score long")
    pairs = stage(best(partial, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    # A null or negative score can't be reached from below, and equal scores share their negatives.
    tops = pairs.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("tops"))
    asked = stage(anchors.join(tops.withColumnRenamed("anchor_id", "id"), "id"))
    partial = dealt(asked, anchor_blocks, "anchor_block", "row_block", row_blocks).groupBy(*keys).cogroup(held).applyInArrow(
        search_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long"
    )
    chosen = best(partial, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return pairs.join(chosen, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(names, columns, strict=True)})
