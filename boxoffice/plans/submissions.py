"""Event-creation form submissions and tier inserts found by event title.

:func:`validate_event_submissions` reports which fields of each
submission fail; :func:`create_events` applies the valid submissions of
organizers (admins may not create events) as published two-hour events
with one General Admission tier.  :func:`insert_by_lookup` adds a tier to
every event whose title matches a submitted title.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.parsing import parse_event_time, parse_price_cents, parse_quantity, shift_hours
from boxoffice.functions.text import byte_len, char_len, text_key
from boxoffice.operators.ids import assign_ids, drop_replays, last_id
from boxoffice.operators.relations import as_table_rows
from boxoffice.schema import INT32_MAX
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

# Limits of the create-event form's columns.
MAX_TITLE = 200
MAX_VENUE = 200
MAX_DESCRIPTION_BYTES = 65535
# Events last two hours; their single tier has this name.
EVENT_HOURS = 2
TIER_NAME = "General Admission"


def _in_int32(c: Column) -> Column:
    return (c >= 0) & (c <= INT32_MAX)


def parsed_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions (replays removed) with parsed values and failing fields."""
    req = drop_replays(submissions).select(
        "*",
        parse_event_time(F.col("starts_at_text")).alias("starts_at"),
        parse_price_cents(F.col("price_text")).alias("price_cents"),
        parse_quantity(F.col("quantity_text")).alias("quantity"),
    )
    checks = [
        ("price_text", F.col("price_cents").isNull() | ~_in_int32(F.col("price_cents"))),
        ("quantity_text", F.col("quantity").isNull() | ~_in_int32(F.col("quantity"))),
        ("starts_at_text", F.col("starts_at").isNull()),
        ("title", F.col("title").isNull() | (char_len("title") > MAX_TITLE)),
        ("venue", F.col("venue").isNull() | (char_len("venue") > MAX_VENUE)),
    ]
    bad = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks)]))
    return req.withColumn("bad_fields", bad)


def validate_event_submissions(submissions: DataFrame) -> DataFrame:
    return parsed_submissions(submissions).select(
        "request_id", "starts_at", "price_cents", "quantity", "bad_fields"
    )


@dataclass(frozen=True)
class Creation:
    outcomes: DataFrame
    tables: Tables
    appended: dict[str, DataFrame]  # only the new rows, per table


def create_events(t: Tables, submissions: DataFrame, named_events: DataFrame | None = None) -> Creation:
    """Judge every submission and create the accepted events and tiers.

    New events get none of the ids in ``named_events`` (event_id)."""
    req = parsed_submissions(submissions)
    orgs = t.organizations.select("org_id").dropna().distinct().withColumn("_org_found", F.lit(True))
    invalid = (F.size("bad_fields") > 0) | (
        F.coalesce(byte_len("description"), F.lit(0)) > MAX_DESCRIPTION_BYTES
    )
    judged = req.join(orgs, "org_id", "left").withColumn(
        "outcome",
        F.when(F.coalesce(F.col("is_admin"), F.lit(False)), F.lit("ADMIN_FORBIDDEN"))
        .when(F.col("org_id").isNull(), F.lit("NO_ORG"))
        .when(invalid, F.lit("INVALID_FIELD"))
        .when(F.col("_org_found").isNull(), F.lit("ORG_NOT_FOUND"))
        .otherwise(F.lit("ACCEPTED")),
    )
    accepted = judged.filter(F.col("outcome") == "ACCEPTED").withColumn(
        "ends_at", shift_hours(F.col("starts_at"), EVENT_HOURS)
    )
    event_base = last_id(t, "event_listings", named_events)
    ticket_base = last_id(t, "ticket_tiers")
    accepted = stage(
        assign_ids(accepted, ["request_id"], "_n", 0).select(
            "*",
            (F.lit(event_base) + F.col("_n")).alias("event_id"),
            (F.lit(ticket_base) + F.col("_n")).alias("ticket_id"),
        )
    )

    none_ts = F.lit(None).cast("timestamp_ntz")
    none_long = F.lit(None).cast("bigint")
    outcomes = accepted.select(
        "request_id", "outcome", "starts_at", "ends_at", "price_cents", "quantity", "event_id", "ticket_id"
    ).unionByName(
        judged.filter(F.col("outcome") != "ACCEPTED").select(
            "request_id", "outcome", none_ts.alias("starts_at"), none_ts.alias("ends_at"),
            none_long.alias("price_cents"), none_long.alias("quantity"),
            none_long.alias("event_id"), none_long.alias("ticket_id"),
        )
    )
    at = F.col("requested_at")
    events = as_table_rows(
        "event_listings",
        accepted.select(
            "event_id", "org_id", "title",
            F.coalesce(F.col("description"), F.lit("")).alias("description"),
            "venue", "starts_at", "ends_at",
            F.col("quantity").alias("capacity"),
            F.lit(True).alias("is_published"),
            "requested_at",
        ),
        at,
    )
    tiers = as_table_rows(
        "ticket_tiers",
        accepted.select(
            "ticket_id", "event_id", F.lit(TIER_NAME).alias("name"), "price_cents",
            F.col("quantity").alias("qty_total"),
        ),
        at,
    )
    appended = {"event_listings": events, "ticket_tiers": tiers}
    tables = t.replace(**{name: getattr(t, name).unionByName(rows) for name, rows in appended.items()})
    return Creation(outcomes, tables, appended)


def insert_by_lookup(
    t: Tables, titles: DataFrame, name: str, price_cents: int, qty_total: int
) -> DataFrame:
    """New tiers ``name`` for every event whose title matches one of ``titles``.

    Titles match ignoring case and accents; events that already have a
    tier of that name (same comparison) get none; new ticket_ids follow
    event_id order above every existing ticket_id.
    """
    keys = titles.select(text_key("title").alias("_title")).dropna().distinct()
    matched = t.event_listings.select("event_id", text_key("title").alias("_title")).join(
        keys, "_title", "left_semi"
    ).select("event_id").distinct()
    has_tier = (
        t.ticket_tiers.filter(text_key("name") == text_key(F.lit(name)))
        .select("event_id")
        .dropna()
        .distinct()
    )
    fresh = matched.join(has_tier, "event_id", "left_anti")
    fresh = assign_ids(fresh, ["event_id"], "ticket_id", last_id(t, "ticket_tiers"))
    return fresh.select(
        "ticket_id",
        "event_id",
        F.lit(name).alias("name"),
        F.lit(price_cents).cast("bigint").alias("price_cents"),
        F.lit(qty_total).cast("bigint").alias("qty_total"),
    )
