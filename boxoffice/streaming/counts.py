"""Live demand counter: registration requests per event and hour.

The feed is deduplicated on request_id with state kept across batches
and restarts, so a replay counts once however late it arrives; counts
are grouped by the hour the request was made, so late arrivals land in
their own hour.  Each micro-batch emits the groups it changed (update
mode); the current table is the latest emitted row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.labels import hour_of
from boxoffice.streaming.feeds import feed_stream, read_batches, run_to_end, write_batch

COUNT_SCHEMA = "event_id bigint, hour timestamp_ntz, requests bigint, cash_requests bigint"


def hourly_counts(requests: DataFrame) -> DataFrame:
    return (
        requests.dropDuplicates(["request_id"])
        .groupBy("event_id", hour_of(F.col("requested_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("payment_method") == "cash", 1)).alias("cash_requests"),
        )
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest emitted count of every (event_id, hour)."""
    updates = read_batches(spark, out, "updates", COUNT_SCHEMA)
    latest = updates.groupBy("event_id", "hour").agg(
        F.max_by(F.struct("requests", "cash_requests"), "batch_id").alias("last")
    )
    return latest.select(
        "event_id",
        "hour",
        F.col("last.requests").cast("bigint").alias("requests"),
        F.col("last.cash_requests").cast("bigint").alias("cash_requests"),
    )


def registration_counts_stream(
    spark: SparkSession,
    base: str,
    out: str,
    feed_base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the counter over everything available, then return the current counts.

    Progress is checkpointed under ``out``; calling again with the same
    ``out`` resumes after the last committed batch.
    """
    stream = feed_stream(spark, feed_base or base, "registration_requests", max_files_per_trigger)
    query = (
        hourly_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(spark, out, batch_id, {"updates": batch}))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_counts(spark, out)
