"""Registration requests applied as if submitted one at a time.

The public form names an event, a student id, a name, an email and a
payment method.  Handling one request: reject incomplete requests and
unknown events; find the student's account by student id, or create one
(rejected when the email already belongs to an account); reject a
student already holding a line for the event, an event without tiers,
or an over-long email; otherwise sell one ticket of the event's
lowest-id tier, paid by card unless the method is exactly ``cash``.

Applying a whole feed at once must give the same outcomes as handling it
request by request in a given order (``seq``).  Two rules couple
requests:

* Account creation.  A new account claims a student id and an email, and
  both are unique.  Which requests create accounts is the greedy
  matching of requests to (student id, email) pairs in ``seq`` order,
  computed in rounds (:func:`greedy_claims`): every request that comes
  first for both its keys wins, requests sharing a key with a winner
  drop out, repeat.  Every round removes at least one request and needs
  a few grouped reductions; random conflict graphs finish in few rounds.
* Duplicate registration.  For a student and an event only the first
  request that passes every other check is accepted; later ones are
  duplicates.  That is a grouped minimum.

Every step is a join or grouped reduction keyed by student id, email,
event or (account, event); none collects a group into one task, also when
one event or email draws most requests or most lack one.  The steps carry
keys and flags only; the requests' texts are stored once and joined to the
outcomes at the end, as rewriting them at every step takes most of the time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.labels import DATE_RECEIPT, date_label, payment_label
from boxoffice.functions.money import ledger_fee
from boxoffice.functions.text import char_len
from boxoffice.operators.chain import first_ticket
from boxoffice.operators.ids import assign_ids, last_id, store_once_each
from boxoffice.operators.relations import (
    CASH_METHOD,
    as_table_rows,
    email_in_use,
    holds_event,
    look_up,
    payment_route,
    special_text_keys,
    with_plain_key,
)
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

log = logging.getLogger(__name__)

# Column limits of a new account, and of an order's email.
MAX_NAME = 120
MAX_EMAIL = 160
MAX_STUDENT_ID = 20
MAX_ORDER_EMAIL = 254
# The one payment method paid at the door (see payment_route).
CASH = CASH_METHOD

OUTCOME_COLUMNS = [
    "request_id", "outcome", "user_id", "is_new_user", "order_id", "ticket_id", "price_cents", "payment_status",
]

# Keys of the rows that an accepted request appends.
NEW_IDS = ["order_id", "order_item_id", "payment_id", "revenue_id"]


def greedy_claims(edges: DataFrame) -> DataFrame:
    """Greedy matching of ``edges`` (seq, a, b) taken in ``seq`` order.

    An edge is taken when no earlier taken edge shares its ``a`` or its
    ``b``.  Each round takes every remaining edge that is the earliest
    for both its keys, then removes the edges sharing a key with a taken
    one.  ``seq`` must be unique.  Each round is staged, so the
    plan does not grow with the number of rounds.
    """
    remaining = stage(edges.select("seq", "a", "b"))
    taken: list[DataFrame] = []
    rounds = 0
    while not remaining.isEmpty():
        rounds += 1
        first_a = remaining.groupBy("a").agg(F.min("seq").alias("seq"))
        first_b = remaining.groupBy("b").agg(F.min("seq").alias("seq"))
        winners = stage(first_a.join(first_b, "seq"))
        taken.append(winners)
        remaining = stage(
            remaining.join(winners.select("a"), "a", "left_anti").join(winners.select("b"), "b", "left_anti")
        )
    log.info("greedy claims settled in %d rounds", rounds)
    if not taken:
        return edges.select("seq", "a", "b").filter(F.lit(False))
    out = taken[0]
    for w in taken[1:]:
        out = out.unionByName(w)
    return out


@dataclass(frozen=True)
class Students:
    """Per request: its keys, the account it resolves to and the new accounts."""

    requests: DataFrame  # requests with resolution columns, without their texts
    created: DataFrame  # seq, user_id, full_name, email, student_id, requested_at of new accounts


def _lengths_ok() -> Column:
    return (
        (char_len("full_name") <= MAX_NAME)
        & (char_len("email") <= MAX_EMAIL)
        & (char_len("student_id") <= MAX_STUDENT_ID)
    )


def _complete() -> Column:
    return F.col("full_name").isNotNull() & F.col("email").isNotNull() & F.col("student_id").isNotNull()


def resolve_student_accounts(t: Tables, req: DataFrame, eligible: Column, texts: DataFrame | None = None) -> Students:
    """Resolve each request's student to an existing or newly created account.

    ``req`` holds request_id, seq, full_name, email, student_id, requested_at and
    any other columns; ``texts``, if given, holds the same student ids and emails
    and is quicker to read.  ``eligible`` marks the requests that would create an
    account for an unknown student if its email is free (complete, valid, and
    passing every request-local check that comes before account creation).

    Added columns: ``snap_user`` (existing account), ``new_user`` and
    ``created_seq`` (account created by this or an earlier request),
    ``email_taken`` (for a student without an existing account: email held when
    this request is handled), ``complete`` and ``lengths_ok`` (the student's texts
    are all there, and short enough).  The texts themselves are left out.
    """
    held = t.accounts.select("user_id", "student_id", "email")
    # Plain keys, as every step from here on groups or joins by them.
    special = special_text_keys(*[df.select("student_id", "email") for df in (req if texts is None else texts, held)])
    asked = req.select(
        *[c for c in req.columns if c not in ("full_name", "requested_at")],
        _complete().alias("complete"),
        _lengths_ok().alias("lengths_ok"),
        (_complete() & eligible & _lengths_ok()).alias("_may_claim"),
    )
    asked = with_plain_key(asked, "student_id", "_sid", special, "request_id").drop("student_id")
    asked = with_plain_key(asked, "email", "_email", special, "request_id").drop("email")
    snap_students = (
        with_plain_key(held.filter(F.col("student_id").isNotNull()), "student_id", "_sid", special, "user_id")
        .groupBy("_sid")
        .agg(F.min("user_id").alias("snap_user"))
    )
    held_emails = with_plain_key(held, "email", "_email", special, "user_id").select("_email")
    asked = look_up(asked, snap_students, ["_sid"], hashed=True)
    unknown = F.col("snap_user").isNull()
    # Emails matter only for students without an account, so the others skip the steps below.
    asked = stage(asked.withColumns({c: F.when(unknown, F.col(c)) for c in ("_sid", "_email")}))
    known = asked.filter(~unknown).drop("_sid", "_email", "_may_claim")
    newcomers = stage(email_in_use(t, asked.filter(unknown), "_email", held_emails))
    candidates = newcomers.filter(F.col("_may_claim") & ~F.col("email_used"))
    # Repeats of one (student id, email) pair after its first request never claim anything.
    edges = candidates.groupBy(F.col("_sid").alias("a"), F.col("_email").alias("b")).agg(F.min("seq").alias("seq"))
    winners = greedy_claims(edges)
    winners = stage(assign_ids(winners, ["seq"], "new_user", last_id(t, "accounts")))

    by_sid = winners.select(F.col("a").alias("_sid"), F.col("seq").alias("created_seq"), "new_user")
    by_email = winners.select(F.col("b").alias("_email"), F.col("seq").alias("_email_claimed_seq"))
    newcomers = look_up(newcomers, by_sid, ["_sid"], hashed=True).drop("_sid")
    newcomers = (
        look_up(newcomers, by_email, ["_email"], hashed=True)
        .withColumn(
            "created_seq",
            F.when(F.col("created_seq") <= F.col("seq"), F.col("created_seq")),
        )
        .withColumn("new_user", F.when(F.col("created_seq").isNotNull(), F.col("new_user")))
        .withColumn(
            "email_taken",
            F.col("email_used") | F.coalesce(F.col("_email_claimed_seq") < F.col("seq"), F.lit(False)),
        )
        .drop("email_used", "_email", "_email_claimed_seq", "_may_claim")
    )
    created = req.join(winners.select("seq", F.col("new_user").alias("user_id")), "seq").select(
        "seq", "user_id", "full_name", "email", "student_id", "requested_at"
    )
    return Students(newcomers.unionByName(known, allowMissingColumns=True), created)


def resolve_students(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Get or create the account of each request's student id, in request_id order.

    Returns (outcomes, new accounts); outcomes are request_id, outcome
    (INVALID_FIELD, EXISTING, EMAIL_TAKEN or CREATED) and user_id.
    """
    columns = ["request_id", "full_name", "email", "student_id", "requested_at"]
    req = store_once_each(requests.select(columns)).withColumn("seq", F.col("request_id"))
    st = resolve_student_accounts(t, req, F.lit(True))
    r = st.requests
    outcome = (
        F.when(~F.col("complete"), F.lit("INVALID_FIELD"))
        .when(F.col("snap_user").isNotNull(), F.lit("EXISTING"))
        .when(F.col("created_seq") < F.col("seq"), F.lit("EXISTING"))
        .when(F.col("created_seq") == F.col("seq"), F.lit("CREATED"))
        .when(~F.col("lengths_ok"), F.lit("INVALID_FIELD"))
        .when(F.col("email_taken"), F.lit("EMAIL_TAKEN"))
    )
    user = F.when(outcome == "EXISTING", F.coalesce(F.col("snap_user"), F.col("new_user"))).when(
        outcome == "CREATED", F.col("new_user")
    )
    outcomes = r.select("request_id", outcome.alias("outcome"), user.alias("user_id"))
    accounts = new_accounts(st.created)
    return outcomes, accounts


def new_accounts(created: DataFrame) -> DataFrame:
    """Accounts created for new students: name, email and student id as submitted."""
    return as_table_rows("accounts", created.select("user_id", "full_name", "email", "student_id"))


@dataclass(frozen=True)
class Registration:
    decisions: DataFrame  # one row per request: request fields, outcome and new ids
    tables: Tables  # the tables with the accepted registrations appended
    appended: dict[str, DataFrame]  # only the new rows, per table


def _label(t: Tables, submitted: DataFrame) -> DataFrame:
    """Outcome, account, tier and price of every request, without the requests' texts."""
    # Events and their tiers in one small table, so that requests are joined once.
    events = t.event_listings.select("event_id").dropna().distinct().withColumn("event_found", F.lit(True))
    tiers = first_ticket(t).select("event_id", "ticket_id", "price_cents")
    req = submitted.select(
        "request_id", "seq", "event_id", "full_name", "email", "student_id", "requested_at",
        (char_len("email") <= MAX_ORDER_EMAIL).alias("order_email_ok"),
    )
    req = look_up(req, events.join(tiers, "event_id", "full"), ["event_id"])
    found = F.coalesce(F.col("event_found"), F.lit(False))
    has_tier = F.col("ticket_id").isNotNull()
    st = resolve_student_accounts(t, req, F.col("event_id").isNotNull() & found & has_tier, submitted)
    complete = F.col("event_id").isNotNull() & F.col("complete")
    r = stage(st.requests.withColumn("user_id", F.coalesce(F.col("snap_user"), F.col("new_user"))))
    # What is held and who comes first depend on student and event alone: both are found once per pair.
    sellable = has_tier & F.col("order_email_ok")
    pairs = stage(
        r.filter(complete & found & F.col("user_id").isNotNull())
        .groupBy("user_id", "event_id")
        .agg(F.min(F.when(sellable, F.col("seq"))).alias("_first_sale"))
    )
    r = look_up(r, holds_event(t, pairs, "user_id"), ["user_id", "event_id"], hashed=True)

    outcome = (
        F.when(~complete, F.lit("INVALID_FIELD"))
        .when(~found, F.lit("EVENT_NOT_FOUND"))
        .when(F.col("user_id").isNull() & ~F.col("lengths_ok"), F.lit("INVALID_FIELD"))
        .when(F.col("user_id").isNull() & F.col("email_taken"), F.lit("EMAIL_TAKEN"))
        .when(F.col("user_id").isNull() & ~has_tier, F.lit("NO_TICKET"))
        .when(F.col("holds_event") | (F.col("_first_sale") < F.col("seq")), F.lit("ALREADY_REGISTERED"))
        .when(~has_tier, F.lit("NO_TICKET"))
        .when(~F.col("order_email_ok"), F.lit("INVALID_FIELD"))
        .when(F.col("_first_sale") == F.col("seq"), F.lit("ACCEPTED"))
    )
    accepted = outcome == "ACCEPTED"
    return r.select(
        F.col("request_id").alias("_request"),
        F.col("seq").alias("_seq"),
        outcome.alias("outcome"),
        F.when(accepted, F.col("user_id")).alias("user_id"),
        (accepted & F.coalesce(F.col("created_seq") == F.col("seq"), F.lit(False))).alias("is_new_user"),
        F.when(accepted, F.col("ticket_id")).alias("ticket_id"),
        F.when(accepted, F.col("price_cents")).alias("price_cents"),
    )


def _store_requests(requests: DataFrame, seq: Column | None) -> DataFrame:
    numbered = requests.withColumn("seq", F.col("request_id") if seq is None else seq)
    return store_once_each(numbered)


def _with_requests(submitted: DataFrame, labels: DataFrame) -> DataFrame:
    """The requests as submitted, with their labels and how the accepted ones are paid."""
    provider, status = payment_route(F.col("payment_method"))
    more = [c for c in labels.columns if c in NEW_IDS]
    return submitted.join(labels, F.col("request_id").eqNullSafe(F.col("_request"))).select(
        "seq",
        "request_id",
        "requested_at",
        "received_at",
        "event_id",
        "full_name",
        "email",
        "student_id",
        "payment_method",
        "outcome",
        "user_id",
        "is_new_user",
        "ticket_id",
        "price_cents",
        F.when(F.col("outcome") == "ACCEPTED", status).alias("payment_status"),
        F.when(F.col("outcome") == "ACCEPTED", provider).alias("provider"),
        *more,
    )


def decide_registrations(t: Tables, requests: DataFrame, seq: Column | None = None) -> DataFrame:
    """Label every request with its outcome, account, tier and price.

    ``seq`` gives the handling order (default: request_id) and must be
    unique per request.  ``requests`` is read several times.
    """
    submitted = _store_requests(requests, seq)
    return _with_requests(submitted, _label(t, submitted))


def register_attendees(
    t: Tables, requests: DataFrame, seq: Column | None = None, named_orders: DataFrame | None = None
) -> Registration:
    """Decide every request, give accepted ones new ids and append their rows.

    New orders get none of the ids in ``named_orders`` (order_id)."""
    submitted = _store_requests(requests, seq)
    labels = stage(_label(t, submitted))
    accepted = F.col("outcome") == "ACCEPTED"
    # Numbered before the requests' texts are joined, so that these move once.
    numbered = assign_ids(labels.filter(accepted), ["_seq"], "_n", 0)
    last = {
        "order_id": last_id(t, "purchases", named_orders),
        "order_item_id": last_id(t, "purchase_lines"),
        "payment_id": last_id(t, "payments"),
        "revenue_id": last_id(t, "fee_ledger"),
    }
    sold = numbered.select("*", *[(F.lit(last[c]) + F.col("_n")).alias(c) for c in NEW_IDS]).drop("_n")
    rejected = labels.filter(~accepted)
    decisions = stage(_with_requests(submitted, sold.unionByName(rejected, allowMissingColumns=True)))
    sold = decisions.filter(accepted)

    at = F.col("requested_at")
    appended = {
        "accounts": new_accounts(sold.filter("is_new_user")),
        "purchases": as_table_rows(
            "purchases", sold.select("order_id", F.col("user_id").alias("buyer_user_id"), "email", "requested_at"), at
        ),
        "purchase_lines": as_table_rows(
            "purchase_lines",
            sold.select(
                "order_item_id", "order_id", "ticket_id", F.lit(1).alias("qty"),
                F.col("price_cents").alias("unit_price_cents"),
            ),
            at,
        ),
        "payments": as_table_rows(
            "payments",
            sold.select(
                "payment_id", "order_id", "provider", F.col("payment_status").alias("status"),
                F.col("price_cents").alias("amount_cents"), "requested_at",
            ),
            at,
        ),
        "fee_ledger": as_table_rows(
            "fee_ledger",
            sold.select("revenue_id", "order_id", ledger_fee(F.col("price_cents")).alias("platform_fee_cents"), "requested_at"),
            at,
        ),
    }
    tables = t.replace(**{name: getattr(t, name).unionByName(rows) for name, rows in appended.items()})
    return Registration(decisions, tables, appended)


def outcomes_of(decisions: DataFrame) -> DataFrame:
    return decisions.select(*OUTCOME_COLUMNS)


def receipts(t: Tables, decisions: DataFrame) -> DataFrame:
    """Confirmation data of every accepted registration."""
    events = stage(t.event_listings.select("event_id", "title", "starts_at", "venue").dropDuplicates(["event_id"]))
    return (
        decisions.filter(F.col("outcome") == "ACCEPTED")
        .join(events, "event_id")
        .select(
            "request_id",
            "order_id",
            "full_name",
            "title",
            "starts_at",
            date_label(F.col("starts_at"), DATE_RECEIPT).alias("starts_at_text"),
            "venue",
            payment_label(F.col("payment_status")).alias("payment_label"),
        )
    )


def outcome_summary(decisions: DataFrame) -> DataFrame:
    """Requests and cash requests per requested event and outcome."""
    return decisions.groupBy("event_id", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("payment_method") == CASH, 1)).alias("cash_requests"),
    )
