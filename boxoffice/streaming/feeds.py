"""Streaming reads of the request feeds and exactly-once per-batch sinks.

Each feed lives at ``<base>/<name>.parquet`` (a file or a folder of part
files).  The stream reads it under the declared schema.

A micro-batch writes all its outputs into fresh attempt folders and then
records the attempt as committed.  A batch that Spark re-runs after a
failure writes a new attempt; readers take exactly one committed attempt
per batch id, so every batch counts once and nothing is ever overwritten
or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from boxoffice.schema import ALL_BY_NAME
from boxoffice.sources.snapshot import is_missing

COMMIT_SCHEMA = "batch_id bigint, attempt string"


def feed_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``name`` under ``base`` as a streaming DataFrame."""
    spec = ALL_BY_NAME[name]
    reader = spark.readStream.schema(spec.struct).option("basePath", base.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class turns the name into a pattern, which lets the
    # file source accept both a single file and a folder of part files.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]").select(*spec.column_names)


def write_batch(spark: SparkSession, folder: str, batch_id: int, outputs: dict[str, DataFrame]) -> None:
    """Write one micro-batch's outputs as a new attempt, then commit it."""
    attempt = f"a{uuid.uuid4().hex}"
    for name, df in outputs.items():
        df.write.parquet(f"{folder}/{name}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).write.parquet(
        f"{folder}/committed/entry={batch_id}-{attempt}"
    )


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    try:
        log = spark.read.parquet(f"{folder}/committed")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)
    # Two committed attempts of one batch hold the same rows; keep one.
    return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_batches(
    spark: SparkSession, folder: str, name: str, schema: str, before: int | None = None
) -> DataFrame:
    """Rows of output ``name`` from every committed batch (before ``before``)."""
    empty = spark.createDataFrame([], f"{schema}, batch_id bigint")
    try:
        rows = spark.read.parquet(f"{folder}/{name}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return empty
    committed = _committed(spark, folder)
    if before is not None:
        committed = committed.filter(F.col("batch_id") < before)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return rows.join(committed, ["batch_id", "attempt"], "left_semi").select(*columns, "batch_id")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
