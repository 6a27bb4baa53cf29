"""Small relational building blocks shared by the jobs.

Lookups that the operational application runs one request at a time
(find the event, is this email used, does this student already hold the
event) become joins that flag every request of a DataFrame at once.
Inserts fill omitted columns with the declared defaults.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import is_special, text_key
from boxoffice.operators.chain import PENDING, SUCCEEDED, registrations
from boxoffice.schema import NOW, SNAPSHOT_BY_NAME, TableSpec
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

# How a registration is paid: exactly "cash" is paid at the door, anything else by card.
CASH_METHOD = "cash"
CASH_ROUTE = ("cash", PENDING)
CARD_ROUTE = ("credit_card", SUCCEEDED)


def as_table_rows(
    spec: TableSpec | str, rows: DataFrame, as_of: Column | dt.datetime | None = None
) -> DataFrame:
    """``rows`` shaped as new rows of the table ``spec``.

    Columns that ``rows`` omits take their declared default (``created_at``
    the insert time ``as_of``, flags false, roles MEMBER) or null; columns
    that ``rows`` carries keep their values, explicit nulls included.
    Other columns of ``rows`` are dropped (``as_of`` may refer to them).
    """
    spec = SNAPSHOT_BY_NAME[spec] if isinstance(spec, str) else spec
    if as_of is not None and not isinstance(as_of, Column):
        # Through text, so the zone-less time does not pass through the session zone.
        as_of = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cols = []
    for c in spec.columns:
        if c.name in rows.columns:
            value = F.col(c.name)
        elif c.default == NOW:
            if as_of is None:
                raise ValueError(f"{spec.name}.{c.name} defaults to the insert time; pass as_of")
            value = as_of
        else:
            value = F.lit(c.default)
        cols.append(value.cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def append_rows(
    table: DataFrame, spec: TableSpec | str, rows: DataFrame, as_of: Column | dt.datetime | None = None
) -> DataFrame:
    """``table`` plus ``rows`` inserted with the declared defaults."""
    return table.unionByName(as_table_rows(spec, rows, as_of))


def look_up(
    requests: DataFrame, known: DataFrame, keys: list[str], spread_by: str = "request_id", hashed: bool = False
) -> DataFrame:
    """Left join of requests with ``known``, which holds one row per ``keys``.

    Stays balanced when many requests share a key or lack one.  ``known`` is
    stored first: a join right above a grouping gives Spark no shuffle of its
    own to split, so a hot key would stay in one task.  Requests without a key
    match nothing and are spread by ``spread_by``.  With ``hashed``, for a large
    ``known``, each task looks its part of it up in memory instead of sorting
    the requests.
    """
    stored = stage(known.withColumn("_spread", F.lit(0).cast("bigint")))
    if hashed:
        stored = stored.hint("shuffle_hash")
    keyless = F.concat(*[F.array(F.col(k).isNull()) for k in keys])
    spread = F.when(F.array_contains(keyless, True), F.xxhash64(spread_by)).otherwise(F.lit(0))
    return requests.withColumn("_spread", spread).join(stored, [*keys, "_spread"], "left").drop("_spread")


def lookup_events(t: Tables, requests: DataFrame) -> DataFrame:
    """Requests with ``event_found``: whether their event_id names an event."""
    events = t.event_listings.select("event_id").dropna().distinct().withColumn("event_found", F.lit(True))
    return look_up(requests, events, ["event_id"]).withColumn(
        "event_found", F.coalesce(F.col("event_found"), F.lit(False))
    )


def special_text_keys(*texts: DataFrame) -> DataFrame | None:
    """Plain strings that stand for the text keys of special texts: one row (text, plain_key) for each.

    ``texts`` hold nothing but the columns of texts to be compared.  Keys compared
    under a collation are slow to sort and group, so this does it only where
    lower case does not decide: a special text gets the lower-case text it
    equals, if there is one, else the first of the special texts it equals.
    Returns None if no text is special.
    """
    every = reduce(DataFrame.union, [df.select(F.explode(F.array(*df.columns)).alias("text")) for df in texts])
    special = stage(every.filter(is_special("text")).distinct())
    if special.isEmpty():
        return None
    special = special.withColumn("alike", text_key("text"))
    groups = stage(special.groupBy("alike").agg(F.min("text").alias("first")))
    others = every.filter(~is_special("text")).select(F.lower("text").alias("lowered")).distinct()
    equal = stage(others.withColumn("alike", text_key("lowered")).join(groups.select("alike"), "alike", "left_semi"))
    keys = groups.join(equal, "alike", "left").select("alike", F.coalesce("lowered", "first").alias("plain_key"))
    return stage(special.join(keys, "alike").select("text", "plain_key"))


def with_plain_key(df: DataFrame, text: str, key: str, special: DataFrame | None, spread_by: str) -> DataFrame:
    """``df`` with the column ``key``: a plain string, equal for texts whose text keys are equal.

    ``special`` comes from :func:`special_text_keys`."""
    if special is None:
        return df.withColumn(key, F.lower(text))
    found = look_up(df.withColumn("_text", F.when(is_special(text), F.col(text))), special.toDF("_text", key), ["_text"], spread_by)
    return found.withColumn(key, F.coalesce(key, F.lower(text))).drop("_text")


def email_in_use(t: Tables, requests: DataFrame, key: str = "_email", held: DataFrame | None = None) -> DataFrame:
    """Requests with ``email_used``: an account holds the email in column ``key``,
    ignoring case and accents.

    ``held`` has the accounts' emails in the same form as ``key``; by default both are text keys."""
    plain = held is not None
    held = held if plain else t.accounts.select(text_key("email").alias(key))
    used = held.dropna().distinct().withColumn("email_used", F.lit(True))
    return look_up(requests, used, [key], hashed=plain).withColumn("email_used", F.coalesce(F.col("email_used"), F.lit(False)))


def holds_event(t: Tables, requests: DataFrame, spread_by: str = "request_id") -> DataFrame:
    """Requests with ``holds_event``: account ``user_id`` already buys a line of ``event_id``.

    Only the purchase history of the requests' own events and accounts is read.
    """
    asked = [requests.select(F.col(c)).dropna().distinct() for c in ("event_id", "user_id")]
    tiers = t.ticket_tiers.join(asked[0], "event_id", "left_semi")
    history = t.replace(
        ticket_tiers=tiers,
        purchase_lines=t.purchase_lines.join(tiers.select("ticket_id"), "ticket_id", "left_semi"),
        purchases=t.purchases.join(asked[1].toDF("buyer_user_id"), "buyer_user_id", "left_semi"),
    )
    held = (
        registrations(history)
        .select(F.col("buyer_user_id").alias("user_id"), "event_id")
        .distinct()
        .withColumn("holds_event", F.lit(True))
    )
    return look_up(requests, held, ["user_id", "event_id"], spread_by).withColumn(
        "holds_event", F.coalesce(F.col("holds_event"), F.lit(False))
    )


def scope_to_org(df: DataFrame, org_id: int | None) -> DataFrame:
    """Rows of one organization; a null org_id selects nothing (never all)."""
    return df.filter(F.col("org_id") == F.lit(org_id).cast("bigint"))


def pending_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("status") == PENDING)


def payment_route(method: Column) -> tuple[Column, Column]:
    """(provider, status) of a registration paid with ``method``."""
    cash = method == CASH_METHOD
    provider = F.when(cash, F.lit(CASH_ROUTE[0])).otherwise(F.lit(CARD_ROUTE[0]))
    status = F.when(cash, F.lit(CASH_ROUTE[1])).otherwise(F.lit(CARD_ROUTE[1]))
    return provider, status


def line_total(price_cents: Column, qty: Column) -> Column:
    """Price times quantity; a product beyond 64 bits (only from corrupt rows)
    becomes null instead of failing the job under ANSI arithmetic."""
    return (price_cents.cast("decimal(20,0)") * qty.cast("decimal(20,0)")).try_cast("bigint")


def events_with_org(t: Tables, events: DataFrame | None = None) -> DataFrame:
    """Events of known organizations with the organization's name."""
    events = t.event_listings if events is None else events
    return events.join(t.organizations.select("org_id", "org_name"), "org_id")
