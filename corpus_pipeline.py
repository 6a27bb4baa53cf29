"""Prepare the documents table for training: filter, deduplicate, mask personal data, pack.

Each stage takes (spark, documents, tables folder) and works on all that the one before kept.
`run` writes every stage's result once and reads it back, so that a lost executor never sets the
work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import near_dedup, packing, pii, quality_classifier, quality_rules
from boxoffice.llm.queries import table, tokenizer_json
from boxoffice.sources.sink import stage

GOOD_SCORE = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, takes for good."""
    model = quality_classifier.train(docs, table(spark, folder, "labels"), F.lit(True))
    return quality_classifier.keep_good(docs, model, GOOD_SCORE)


def keep_regular_wording(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Every row is judged by itself, whatever its id."""
    return quality_rules.judge(docs, keep=docs.columns).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by a key of their own, so that missing and repeated ids change nothing: of
    identical rows one stays. Texts without words are no duplicates and all stay."""
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    kept = near_dedup.near_duplicates(rows.select("row", "doc.text"), id_col="row").where("kept")
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind; n_chars follows the new text."""
    found = pii.find_personal_data(docs, keep=docs.columns)
    text = F.when(F.col("kept.text").isNotNull(), pii.masked(F.col("kept.text"), F.col("found")))
    rows = found.select("kept.*", text.alias("masked_text"))
    changed = F.when(F.col("masked_text") == F.col("text"), F.col("n_chars")).otherwise(F.length("masked_text"))
    return rows.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).withColumn("text", F.col("masked_text")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_regular_wording),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, folder, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder))
    return docs
