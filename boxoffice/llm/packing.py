"""Pack documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. The remaining pieces are packed by their
lengths alone: the histogram of lengths, which has at most one entry per possible length, is
solved by bin completion (`bin_completion`), and each piece finds its place by its rank among
the pieces of its length. No step needs all pieces, or all pieces of one length, in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.bin_completion import Filling, pack
from boxoffice.llm.bpe_codec import Encoder, learned_encoder
from boxoffice.sources.sink import stage

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a first one that may be shorter."""
    first = tokens % capacity
    return [first] * (first > 0) + [capacity] * (tokens // capacity)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return learned_encoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every text, end it with `end_id` and cut it: one row per piece with its ids' CRC-32."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids, sizes = encoder.encode(part.column(1))
                owner, out, to = [], [], np.cumsum(sizes)
                for row, (end, size) in enumerate(zip(to.tolist(), sizes.tolist(), strict=True)):
                    own, start = np.append(ids[end - size : end], end_id).astype("<u4"), 0
                    for piece, length in enumerate(cut_lengths(size + 1, capacity)):
                        owner.append(row)
                        out.append((piece, start, length, zlib.crc32(own[start : start + length])))
                        start += length
                columns = [part.column(0).take(pa.array(owner)), *map(pa.array, zip(*out, strict=True))]
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids_crc32"])
        # The worker stays for later tasks of any kind, which need this memory.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(cut, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {PIECES}")


def placements(fillings: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, pieces in each, offset)."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling in fillings:
        offset = 0
        for length, each in filling.items:
            rank = ranks.get(length, 0)
            ranks[length] = rank + each * filling.bins
            rows.append((length, rank, ranks[length], sequence, each, offset))
            offset += length * each
        sequence += filling.bins
    return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in a sequence of at most `capacity` tokens, in few sequences.

    One row comes out per piece: id, piece, start, length, ids_crc32, sequence_id, offset. A null
    or empty text is one piece holding only `end_id`; repeated rows are packed as often as they
    occur; other columns are not read.
    """
    spark = docs.sparkSession
    pieces = stage(token_pieces(docs, tokenizer_json, capacity, end_id, id_col=id_col, text_col=text_col))
    full = pieces.where(F.col("length") == capacity)
    # Pieces of one length are dealt over buckets, so that ranking them never needs all of them together.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = pieces.where(F.col("length") < capacity).withColumn(
        "bucket", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(buckets))
    )
    counted = short.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    fillings = pack(counts, capacity)
    sequences = sum(f.bins for f in fillings)

    by_length = Window.partitionBy("length").orderBy("bucket")
    before = counted.select("length", "bucket", (F.sum("n").over(by_length) - F.col("n")).alias("before"))
    in_bucket = Window.partitionBy("length", "bucket").orderBy(id_col, "start", "ids_crc32")
    ranked = (
        short.withColumn("place", F.row_number().over(in_bucket) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    # At most a few rows for each step of the packing search.
    table = spark.createDataFrame(
        placements(fillings), "of_length long, first long, end long, sequence long, each long, shift long"
    )
    here = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    nth = F.col("rank") - F.col("first")
    columns = [id_col, "piece", "start", "length", "ids_crc32"]
    placed = ranked.join(F.broadcast(table), here).select(
        *columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("shift") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
    alone = full.select(
        *columns, (F.monotonically_increasing_id() + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.unionByName(alone)
