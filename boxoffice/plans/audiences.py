"""Pairs of events that attract the same students.

A set-similarity join with a prefix filter.  Buyers are ordered from the one
with the fewest events to the one with the most.  Two similar audiences must
then share a buyer among the first ones of both, so events meet only there,
and the few buyers who attend nearly everything make no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators.chain import registrations
from boxoffice.operators.ids import number_within
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def similar_audiences(t: Tables, percent: int = 5) -> DataFrame:
    """Pairs of events whose audiences share at least ``percent`` of all their buyers.

    shared_buyers attend both events, all_buyers at least one of them."""
    known = t.event_listings.select("event_id")
    audience = stage(
        registrations(t).join(known, "event_id", "left_semi").select("event_id", F.col("buyer_user_id").alias("buyer")).distinct()
    )
    sizes = stage(audience.groupBy("event_id").agg(F.count(F.lit(1)).alias("size")))
    attended = stage(audience.groupBy("buyer").agg(F.count(F.lit(1)).alias("events")))
    ordered = number_within(audience.join(attended, "buyer"), "event_id", ["events", "buyer"], "place")
    # Without a shared buyer up to here, what is left is too small a part of the audience.
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    met = stage(ordered.join(sizes, "event_id").filter(F.col("place") <= first).select("buyer", "event_id", "size"))

    other = met.select("buyer", F.col("event_id").alias("other_id"), F.col("size").alias("other_size"))
    smaller = F.struct("size", "event_id") < F.struct(F.col("other_size").alias("size"), F.col("other_id").alias("event_id"))
    fits = F.col("size") * 100 >= F.col("other_size") * percent
    pairs = met.join(other, "buyer").filter(smaller & fits).drop("buyer").distinct()
    # The smaller audience is looked up in the larger one.
    shared = (
        pairs.join(audience, "event_id")
        .join(audience.select(F.col("event_id").alias("other_id"), "buyer"), ["other_id", "buyer"])
        .groupBy("event_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared_buyers"), F.first(F.col("size") + F.col("other_size")).alias("both"))
        .withColumn("all_buyers", F.col("both") - F.col("shared_buyers"))
    )
    return shared.filter(F.col("shared_buyers") * 100 >= F.col("all_buyers") * percent).select(
        F.least("event_id", "other_id").alias("event_id"),
        F.greatest("event_id", "other_id").alias("other_event_id"),
        "shared_buyers",
        "all_buyers",
    )
