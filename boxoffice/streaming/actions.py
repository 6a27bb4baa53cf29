"""Staff pay/cancel actions applied continuously to payments.

Replays are dropped with state kept across restarts.  Each micro-batch
is authorized against the order owners, its outcomes are appended and
its per-order decisions recorded; the payments table is the snapshot
with, per order, the decision of the highest request_id seen so far, so
a late request with a lower request_id never overrides a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators.chain import order_owner
from boxoffice.plans.actions import action_outcomes, apply_decisions, authorize_order_actions, order_decisions
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables, load_tables
from boxoffice.streaming.feeds import feed_stream, read_batches, run_to_end, write_batch

DECISION_SCHEMA = "order_id bigint, request_id bigint, new_status string"
OUTCOME_SCHEMA = "request_id bigint, order_id bigint, outcome string"


def latest_decisions(spark: SparkSession, out: str) -> DataFrame:
    decided = read_batches(spark, out, "decisions", DECISION_SCHEMA)
    return decided.groupBy("order_id").agg(
        F.max(F.struct("request_id", "new_status")).alias("last")
    ).select("order_id", F.col("last.new_status").alias("new_status"))


def current_payments(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    return apply_decisions(t.payments, latest_decisions(spark, out))


def action_outcomes_so_far(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "outcomes", OUTCOME_SCHEMA).drop("batch_id")


def order_actions_stream(
    spark: SparkSession,
    base: str,
    out: str,
    feed_base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every available action, then return the current payments table."""
    t = load_tables(spark, base)
    # The owners of the snapshot's orders do not change while the stream runs.
    owners = stage(order_owner(t))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        authorized = stage(authorize_order_actions(t, batch, owners))
        write_batch(
            spark, out, batch_id, {"outcomes": action_outcomes(authorized), "decisions": order_decisions(authorized)}
        )

    query = (
        feed_stream(spark, feed_base or base, "order_actions", max_files_per_trigger)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_payments(spark, t, out)
