"""Failed sign-ins grouped live into bursts, so that password guessing stands out.

Failures of one email belong to one burst while at most six hours lie between
neighbours.  All failures within one six-hour slot are therefore one piece of
a burst, however many there are.  Each micro-batch adds the pieces it saw,
and bursts are the chains of pieces: they grow while the feed arrives, and
late attempts join the burst they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.functions.text import text_key
from boxoffice.functions.times import epoch_seconds
from boxoffice.plans.principals import sign_in_attempts
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import load_tables
from boxoffice.streaming.feeds import feed_stream, read_batches, run_to_end, write_batch

HOURS = 6
PIECE_SCHEMA = (
    "slot bigint, first_request_id bigint, email string, started_at timestamp_ntz, ended_at timestamp_ntz, attempts bigint"
)


def _merged() -> list[F.Column]:
    first = F.min(F.struct("first_request_id", "email"))
    return [
        first["first_request_id"].alias("first_request_id"),
        first["email"].alias("email"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
    ]


def burst_pieces(failures: DataFrame) -> DataFrame:
    """Failures (request_id, email, requested_at) added up by email and six-hour slot."""
    single = failures.select(
        F.col("request_id").alias("first_request_id"),
        "email",
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("attempts"),
        F.floor(epoch_seconds(F.col("requested_at")) / (HOURS * 3600)).alias("slot"),
    )
    return single.groupBy(text_key("email").alias("_email"), "slot").agg(*_merged()).drop("_email")


def current_bursts(spark: SparkSession, out: str) -> DataFrame:
    """All bursts so far, the growing ones included."""
    pieces = read_batches(spark, out, "pieces", PIECE_SCHEMA).drop("batch_id")
    slots = pieces.groupBy(text_key("email").alias("_email"), "slot").agg(*_merged())
    in_order = Window.partitionBy("_email").orderBy("slot")
    before = F.lag("ended_at").over(in_order)
    begins = F.coalesce(F.col("started_at") > before + F.expr(f"INTERVAL {HOURS} HOURS"), F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(in_order))
    return numbered.groupBy("_email", "_burst").agg(*_merged()).drop("_email", "_burst")


def failed_sign_in_bursts(
    spark: SparkSession, base: str, out: str, feed_base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read every available attempt, then return all bursts; calling again with the same ``out`` resumes."""
    t = load_tables(spark, base)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        attempts = stage(batch)
        failed = sign_in_attempts(t, attempts).filter(F.col("outcome") != "SIGNED_IN").select("request_id")
        failures = attempts.filter(F.col("email").isNotNull()).join(failed, "request_id", "left_semi")
        write_batch(spark, out, batch_id, {"pieces": burst_pieces(failures)})

    query = (
        feed_stream(spark, feed_base or base, "sign_in_requests", max_files_per_trigger)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_bursts(spark, out)
