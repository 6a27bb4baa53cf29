"""Stable placement of rows on shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard has its own order of preference over them,
a permutation given by two hashes of its name, and the shards take turns in claiming their next
free slot. Each shard so gets an equal share to within one slot, and when a shard joins or
leaves, nearly all other slots keep their owner. A row is placed by one hash and one lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Index of the owning shard for each slot. Independent of the order in which shards are listed."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    digests = [hashlib.sha256(shards[i].encode()).digest() for i in order]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests] if size > 2 else [1] * len(order)
    owner, free = np.full(size, -1, np.int32), size
    while free:
        for turn, shard in enumerate(order[:free]):
            while owner[place[turn]] >= 0:
                place[turn] = (place[turn] + stride[turn]) % size
            owner[place[turn]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """(slot, shard) rows, `size` of them."""
    owner = fill_slots(shards, size)
    return spark.createDataFrame([(slot, shards[i]) for slot, i in enumerate(owner.tolist())], "slot int, shard string")


def assign_shards(rows: DataFrame, shards: list[str], keys: list[str], *, size: int = TABLE_SIZE) -> DataFrame:
    """The shard of every row, by its key columns: the keys, slot, shard.

    Equal keys share a shard; nulls are a key value like any other. One row comes out per input
    row, repeated rows included; columns other than the keys are not read. The broadcast table
    has `size` rows, whatever the input.
    """
    keyed = rows.select(F.struct(*[F.col(k) for k in keys]).alias("key"))
    placed = keyed.withColumn("slot", F.pmod(F.xxhash64("key"), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, size)), "slot").select("key.*", "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: list[str], keys: list[str], *, size: int = TABLE_SIZE) -> None:
    """Write all columns of all rows into one folder per shard, `path`/shard=NAME.

    The rebalancing exchange splits shards with many rows over several tasks and files. A column
    of the input named shard is kept as shard_input.
    """
    if "shard" in rows.columns:
        rows = rows.withColumnRenamed("shard", "shard_input")
        keys = ["shard_input" if k == "shard" else k for k in keys]
    whole = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    slot = F.pmod(F.xxhash64(F.struct(*[F.col(k) for k in keys])), F.lit(size)).cast("int").alias("slot")
    placed = rows.select(whole, slot).join(F.broadcast(slot_table(rows.sparkSession, shards, size)), "slot")
    placed.select("row.*", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
