"""Free seats given out in the order students registered, and a waiting list after that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators.ids import number_within
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def free_seats(t: Tables) -> DataFrame:
    """Per tier, the seats still free: within the tier's stock and the event's capacity.

    Every sold line takes its quantity, whatever the state of its payment."""
    sold = t.purchase_lines.groupBy("ticket_id").agg(F.sum("qty").alias("sold"))
    tiers = t.ticket_tiers.select("ticket_id", "event_id", "qty_total").join(sold, "ticket_id", "left").fillna(0, ["sold"])
    per_event = tiers.groupBy("event_id").agg(F.sum("sold").alias("event_sold"))
    room = t.event_listings.select("event_id", "capacity").join(per_event, "event_id")
    left = F.least(F.col("qty_total") - F.col("sold"), F.col("capacity") - F.col("event_sold"))
    return tiers.join(room, "event_id").select("ticket_id", F.greatest(left, F.lit(0)).alias("free"))


def allocate_seats(t: Tables, accepted: DataFrame) -> DataFrame:
    """Seat or waiting place of every accepted registration (request_id, event_id, ticket_id).

    Each event's requests ask for one tier and are served by request_id. Their
    places are numbered over many tasks, as one event may draw most requests."""
    placed = number_within(accepted.select("request_id", "event_id", "ticket_id"), "event_id", ["request_id"], "place")
    seated = F.col("place") <= F.col("free")
    return placed.join(stage(free_seats(t)), "ticket_id").select(
        "request_id",
        "event_id",
        "ticket_id",
        seated.alias("seated"),
        F.when(~seated, F.col("place") - F.col("free")).cast("bigint").alias("waiting_place"),
    )
