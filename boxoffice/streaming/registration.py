"""Registration as a continuous job over the request feed.

Requests are handled in arrival order, by (received_at, request_id).  A run
decides all that is available as one batch, so outcomes do not depend on
how arrivals are spread over files; a request that turns up after later
arrivals were decided stops the stream.  Each batch is decided by
the set-based registration against the snapshot plus every row appended
by earlier committed batches, which is exactly the state a one-at-a-time
handler would see.  Replays are dropped with state kept across restarts;
outcomes and appended rows are written per batch id, so a re-run batch
replaces its own partial output and nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators.ids import assign_ids
from boxoffice.plans.registration import OUTCOME_COLUMNS, register_attendees
from boxoffice.schema import SNAPSHOT_BY_NAME
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables, load_tables
from boxoffice.streaming.feeds import feed_stream, read_batches, run_to_end, write_batch

APPENDED = ["accounts", "purchases", "purchase_lines", "payments", "fee_ledger"]
DECIDED_SCHEMA = "received_at timestamp_ntz, request_id bigint"
OUTCOME_SCHEMA = (
    "request_id bigint, outcome string, user_id bigint, is_new_user boolean, order_id bigint, "
    "ticket_id bigint, price_cents bigint, payment_status string"
)


def _schema_text(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_BY_NAME[name].struct.fields)


def tables_before(spark: SparkSession, snapshot: Tables, out: str, batch_id: int | None = None) -> Tables:
    """The snapshot plus all rows appended by batches before ``batch_id``."""
    grown = {}
    for name in APPENDED:
        added = read_batches(spark, out, f"appended_{name}", _schema_text(name), before=batch_id)
        grown[name] = getattr(snapshot, name).unionByName(added.drop("batch_id"))
    return snapshot.replace(**grown)


def outcomes_so_far(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)


def register_attendees_stream(
    spark: SparkSession,
    base: str,
    out: str,
    feed_base: str | None = None,
) -> DataFrame:
    """Apply every available registration request, then return all outcomes."""
    snapshot = load_tables(spark, base)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch)
        arrival = F.struct("received_at", "request_id")
        span = batch.agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).first()
        decided = read_batches(spark, out, "decided", DECIDED_SCHEMA, before=batch_id).agg(F.max(arrival).alias("last")).first().last
        if span.first and decided and tuple(span.first) < tuple(decided):
            raise ValueError(
                f"request {span.first.request_id} arrived at {span.first.received_at}, before requests already decided "
                f"(up to {decided.received_at})"
            )
        current = tables_before(spark, snapshot, out, batch_id)
        # Places in the order of arrival: single numbers are compared without sorting the requests again.
        placed = stage(assign_ids(batch, ["received_at", "request_id"], "place", 0))
        done = register_attendees(current, placed, seq=F.col("place"))
        outputs = {"outcomes": done.decisions.select(*OUTCOME_COLUMNS)}
        outputs.update({f"appended_{name}": rows for name, rows in done.appended.items()})
        outputs["decided"] = spark.createDataFrame([tuple(span.last)] if span.last else [], DECIDED_SCHEMA)
        write_batch(spark, out, batch_id, outputs)

    query = (
        feed_stream(spark, feed_base or base, "registration_requests")
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return outcomes_so_far(spark, out)
