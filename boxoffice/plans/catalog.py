"""Public event listings: front page, full catalog, form choices and card labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions import labels
from boxoffice.functions.money import price_label
from boxoffice.functions.text import text_key
from boxoffice.operators.chain import min_ticket_price
from boxoffice.operators.relations import events_with_org
from boxoffice.sources.snapshot import Tables


def earliest_first() -> list:
    return [F.col("starts_at").asc(), F.col("event_id").asc()]


def published_events(t: Tables) -> DataFrame:
    return t.event_listings.filter(F.col("is_published"))


def listed_events(t: Tables) -> DataFrame:
    """Published events of known organizations with their cheapest tier price.

    Past events are included; an event without tiers has a null price.
    """
    return events_with_org(t, published_events(t)).join(min_ticket_price(t), "event_id", "left")


def featured_events(t: Tables, k: int = 6) -> DataFrame:
    """The k earliest listed events (top-k, not a full sort)."""
    return listed_events(t).orderBy(*earliest_first()).limit(k).select(
        "event_id", "title", "venue", "starts_at", "ends_at", "org_name", "price_cents"
    )


def event_catalog(t: Tables) -> DataFrame:
    """Every listed event, earliest first."""
    return listed_events(t).select(
        "event_id", "title", "venue", "description", "starts_at", "ends_at", "org_name", "price_cents"
    ).orderBy(*earliest_first())


def event_titles(t: Tables) -> DataFrame:
    """Published events ordered by title as the database compares text."""
    return (
        published_events(t)
        .select("event_id", "title")
        .orderBy(text_key("title"), F.col("event_id"))
    )


def event_cards(t: Tables) -> DataFrame:
    """Catalog rows rendered to price labels, date labels and a description."""
    p = F.col("price_cents")
    return listed_events(t).select(
        "event_id",
        price_label(p, labels.FREE_FEATURED).alias("price_label_featured"),
        price_label(p, labels.FREE_CATALOG).alias("price_label_catalog"),
        labels.date_label(F.col("starts_at"), labels.DATE_SHORT).alias("date_short"),
        labels.date_label(F.col("starts_at"), labels.DATE_LONG).alias("date_long"),
        labels.description_or_default(F.col("description"), F.col("title")).alias("description_text"),
    )
