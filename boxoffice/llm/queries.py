"""The operators applied to the standard corpus tables, as functions of (spark, tables folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import (
    bpe_codec,
    license_scan,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    source_divergence,
    token_counts,
    topk_search,
)
from boxoffice.sources.sink import new_output_dir


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def count_equal(values: str, wanted: int) -> Column:
    """How many entries of an array column equal a value."""
    return F.size(F.filter(values, lambda v: v == wanted)).cast("long")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every twentieth embedding."""
    return topk_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_json())


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document; a quarter of the ids is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 256, that each document belongs to."""
    return sharding.assign_shards(table(spark, folder, "documents"), [f"shard-{i:03}" for i in range(256)], ["doc_id"])


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.encode_and_verify(table(spark, folder, "documents"), tokenizer_json())


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_json())


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group that stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document's wording and whether it passes the quality rules."""
    return quality_rules.judge(table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the fixed formats, and all spans found."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    counts = [count_equal("base.kind", k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)]
    base = F.sha2(pii.described(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, pii.described(F.col("found")).alias("spans"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return license_scan.scan_licences(table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the fixed rules, and all spans found.

    Texts that the ledger in the folder `ledger` knows are not scanned again; by default it is new."""
    ledger = ledger or f"{new_output_dir(spark, 'secret_ledger')}/scanned"
    found = secret_scan.scan_secrets(table(spark, folder, "documents"), ledger)
    fixed = secret_scan.FIXED_RULES
    counts = [count_equal("found.rule", n).alias(f"n_{r.kind}") for n, r in enumerate(fixed)]
    base = F.filter("found", lambda s: s.rule < len(fixed))
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.described(base), 256).alias("base_sha256"), secret_scan.described(F.col("found")).alias("spans")
    )


def compare_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return source_divergence.compare_sources(table(spark, folder, "documents"))
