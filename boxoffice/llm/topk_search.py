"""Exact top-k search by inner product over sparse or dense integer vectors.

Vectors are kept as rows of (dimension, weight). The search is exhaustive and works a term at a
time: for each dimension, the weights of a block of queries are scattered through the postings of
that dimension into a dense array of scores. Each task scores one block of queries against one
block of vectors and selects its best k; the partial lists are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.integer_vectors import EXACT, dense, fitting, products, widest

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 64
ROWS_AT_ONCE = 1_024

#: Sums of products of components below this fit into 64 bits for up to 2^11 dimensions.
WIDE = 2.0**26


def quantized(vector: Column, scale: float) -> Column:
    """floor(scale * x) for each component, as doubles; null for vectors that are null or hold a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def level(x: Column) -> Column:
        scaled = F.lit(scale) * x.cast("double")
        # From 2^53 on doubles are whole already, and floor() would cut them off at 64 bits.
        return F.when(F.abs(scaled) < EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    return F.when(~bad, F.transform(vector, level))


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best vectors but itself, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, n = ids[order], vectors[order], len(ids)
    # Vectors whose sums may not fit into 64 bits are left out here and scored one by one below.
    fits = [np.abs(v).max(axis=1, initial=0) < WIDE for v in (queries, vectors)]
    wide_queries, wide_vectors = (np.flatnonzero(~f) for f in fits)
    all_queries, all_vectors = queries, vectors
    queries, vectors = (np.where(f[:, None], v, 0) for f, v in zip(fits, (queries, vectors), strict=True))
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.int32 if largest < 2**31 and all(f.all() for f in fits) else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    postings = []
    for begin in range(0, n, ROWS_AT_ONCE):
        part = vectors[begin : begin + ROWS_AT_ONCE]
        rows = [np.flatnonzero(part[:, term]) for term in range(part.shape[1])]
        postings.append((begin, len(part), [(r, part[r, term, None]) for term, r in enumerate(rows)]))
    out = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries[first : first + QUERIES_AT_ONCE]
        used = np.flatnonzero(block.any(axis=0))
        scores = np.zeros((n, len(block)), kind)
        for begin, size, terms in postings:
            part = scores[begin : begin + size]
            for term in used:
                rows, weights = terms[term]
                part[rows] += weights * block[:, term]
        scores = np.ascontiguousarray(scores.T)
        for row in wide_vectors:
            scores[:, row] = products(all_queries[first : first + len(block)], all_vectors[row])
        for query in wide_queries[(wide_queries >= first) & (wide_queries < first + len(block))]:
            scores[query - first] = products(all_vectors, all_queries[query])
        for query, own in zip(query_ids[first : first + QUERIES_AT_ONCE], scores, strict=True):
            others = np.flatnonzero(ids != query) if len(ids) <= k + 1 else None
            if others is None:
                # Everything above the k+1st best score, and of those that equal it the smallest ids.
                edge = np.partition(own, n - k - 1)[n - k - 1]
                others = np.append(np.flatnonzero(own > edge), np.flatnonzero(own == edge)[: k + 1])
                others = others[ids[others] != query]
            best = others[np.lexsort((ids[others], -own[others]))][:k]
            out.append((np.full(len(best), query), ids[best], fitting(own[best].astype(np.int64))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The k best vectors for every row that `is_query` selects: query_id, rank, vec_id, score.

    Scores are inner products of floor(scale * component). Vectors of different length are compared
    over the dimensions they share. Rows with a null id, and vectors that are null or hold a null or
    non-finite component, take no part. Rows that repeat an id count once, with their smallest
    vector. Other columns are not read. A result's
    score beyond 64 bits ends the job with an error.
    """
    chosen = vectors.select(
        F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("weights"), is_query.alias("asks")
    ).where("id is not null and weights is not null")
    items = chosen.groupBy("id").agg(F.min("weights").alias("weights"), F.max("asks").alias("asks"))
    sizes = items.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks = max(1, -(-sizes.rows // block_rows))
    query_blocks = max(1, -(-sizes.queries // block_rows))
    place = F.xxhash64("id")
    asked = items.where("asks").select(
        "id",
        "weights",
        F.pmod(place, F.lit(query_blocks)).alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("row_block"),
    )
    held = items.select(
        "id",
        "weights",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"),
        F.pmod(place, F.lit(row_blocks)).alias("row_block"),
    )

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(rows):
            width = widest(queries["weights"], rows["weights"])
            found = best_matches(
                np.asarray(queries["id"]), dense(queries["weights"], width), np.asarray(rows["id"]), dense(rows["weights"], width), k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    blocks = ("query_block", "row_block")
    partial = (
        asked.groupBy(*blocks).cogroup(held.groupBy(*blocks)).applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
