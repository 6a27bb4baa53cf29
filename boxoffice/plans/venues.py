"""Events booked into one venue at overlapping times.

An interval join by time buckets.  Bucket widths double from one level to the
next, and an event lies on the lowest level whose width is at least its
length, where it touches two buckets at most.  It meets the events of its own
and all higher levels in their buckets, so that neither an event of many years
nor a crowded venue makes events meet without need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import text_key
from boxoffice.functions.times import epoch_seconds
from boxoffice.sources.snapshot import Tables

#: Bucket width of the lowest level.
HOUR = 3600


def venue_conflicts(t: Tables) -> DataFrame:
    """One row per pair of events of one venue whose times overlap, with the time they share.

    Venues compare ignoring case and accents; events without a venue or without
    duration conflict with nothing."""
    length = F.col("last") - F.col("first") + 1
    events = (
        t.event_listings.filter(F.col("venue").isNotNull() & (F.col("ends_at") > F.col("starts_at")))
        .select("event_id", "venue", "starts_at", "ends_at", epoch_seconds(F.col("starts_at")).alias("first"), epoch_seconds(F.col("ends_at")).alias("last"))
        .withColumn("level", F.greatest(F.lit(0), F.ceil(F.log2(length / HOUR))).cast("int"))
    )
    # The levels in use: at most 40, as widths double.
    levels = [r.level for r in events.select("level").distinct().collect()]

    def bucket(second: str, level: str) -> F.Column:
        return F.floor(F.col(second) / (F.lit(HOUR) * F.pow(F.lit(2), F.col(level))))

    def in_buckets(rows: DataFrame, level: str) -> DataFrame:
        return rows.withColumn("bucket", F.explode(F.sequence(bucket("first", level), bucket("last", level))))

    higher = F.explode(F.filter(F.array(*[F.lit(n) for n in levels]).cast("array<int>"), lambda n: n >= F.col("level")))
    longer = in_buckets(events, "level").select(
        text_key("venue").alias("place"), F.col("level").alias("met"), "bucket",
        *[F.col(c).alias(f"other_{c}") for c in ("event_id", "level", "starts_at", "ends_at")],
    )
    shorter = in_buckets(events.withColumn("met", higher), "met").withColumn("place", text_key("venue"))
    starts, ends = F.greatest("starts_at", "other_starts_at"), F.least("ends_at", "other_ends_at")
    once = (F.col("level") < F.col("other_level")) | (F.col("event_id") < F.col("other_event_id"))
    met = shorter.join(longer, ["place", "met", "bucket"]).filter(once & (starts < ends))
    # Two events may meet in two buckets; the one in which their overlap starts counts.
    here = F.floor(epoch_seconds(starts) / (F.lit(HOUR) * F.pow(F.lit(2), F.col("met")))) == F.col("bucket")
    return met.filter(here).select(
        F.least("event_id", "other_event_id").alias("event_id"),
        F.greatest("event_id", "other_event_id").alias("other_event_id"),
        starts.alias("overlap_starts_at"),
        ends.alias("overlap_ends_at"),
    )
