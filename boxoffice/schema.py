"""Declared layout of the ticketing tables and request feeds.

Everything that other modules need to know about a table lives here as
data: column types, which columns the operational schema declares
``NOT NULL``, text length limits, primary and unique keys, foreign keys
and the row-level ``CHECK`` rules.  Loading, integrity checks and the
clean/quarantine split all read these declarations instead of repeating
them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
FLAG = T.BooleanType()
TS = T.TimestampNTZType()

# Upper bound of the operational database's unsigned 32-bit integers.
UINT32_MAX = 4294967295
# Upper bound of the signed 32-bit arguments used when events are created.
INT32_MAX = 2147483647
# The only payment states the operational schema allows.
PAYMENT_STATUSES = ("PENDING", "SUCCEEDED", "FAILED", "REFUNDED")


# Marks a column whose default is the time of the insert.
NOW = "now"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Check:
    """A declared row rule; ``sql`` is true for a row that breaks it."""

    rule: str
    sql: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    text_keys: frozenset[str] = field(default_factory=frozenset)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name, dtype, required=False, max_chars=None, max_bytes=None, default=None):
    return Column(name, dtype, required, max_chars, max_bytes, default)


ORGANIZATIONS = TableSpec(
    "organizations",
    (_c("org_id", LONG, True), _c("org_name", TEXT, max_chars=120)),
    ("org_id",),
)

ACCOUNTS = TableSpec(
    "accounts",
    (
        _c("user_id", LONG, True),
        _c("full_name", TEXT, max_chars=120),
        _c("email", TEXT, max_chars=160),
        _c("student_id", TEXT, max_chars=20),
        _c("password_hash", TEXT, max_chars=255),
        _c("is_admin", FLAG, default=False),
    ),
    ("user_id",),
    unique_keys=(("email",), ("student_id",)),
    text_keys=frozenset({"email", "student_id"}),
)

ORG_MEMBERS = TableSpec(
    "org_members",
    (_c("org_id", LONG, True), _c("user_id", LONG, True), _c("role", TEXT, True, max_chars=50, default="MEMBER")),
    ("org_id", "user_id"),
    foreign_keys=(
        ForeignKey("org_id", "organizations", "org_id"),
        ForeignKey("user_id", "accounts", "user_id"),
    ),
)

EVENT_LISTINGS = TableSpec(
    "event_listings",
    (
        _c("event_id", LONG, True),
        _c("org_id", LONG, True),
        _c("title", TEXT, True, max_chars=200),
        _c("description", TEXT, max_bytes=65535),
        _c("venue", TEXT, max_chars=200),
        _c("starts_at", TS, True),
        _c("ends_at", TS, True),
        _c("capacity", LONG, True),
        _c("is_published", FLAG, True, default=False),
        _c("created_at", TS, True, default=NOW),
    ),
    ("event_id",),
    foreign_keys=(ForeignKey("org_id", "organizations", "org_id"),),
    checks=(
        Check("ends_after_start", "ends_at <= starts_at"),
        Check("non_negative:capacity", "capacity < 0"),
    ),
)

TICKET_TIERS = TableSpec(
    "ticket_tiers",
    (
        _c("ticket_id", LONG, True),
        _c("event_id", LONG, True),
        _c("name", TEXT, True, max_chars=120),
        _c("price_cents", LONG, True),
        _c("qty_total", LONG, True),
    ),
    ("ticket_id",),
    unique_keys=(("event_id", "name"),),
    foreign_keys=(ForeignKey("event_id", "event_listings", "event_id"),),
    checks=(
        Check("non_negative:price_cents", "price_cents < 0"),
        Check("non_negative:qty_total", "qty_total < 0"),
    ),
    text_keys=frozenset({"name"}),
)

PURCHASES = TableSpec(
    "purchases",
    (
        _c("order_id", LONG, True),
        _c("buyer_user_id", LONG),
        _c("email", TEXT, True, max_chars=254),
        _c("created_at", TS, True, default=NOW),
    ),
    ("order_id",),
    foreign_keys=(ForeignKey("buyer_user_id", "accounts", "user_id"),),
)

PURCHASE_LINES = TableSpec(
    "purchase_lines",
    (
        _c("order_item_id", LONG, True),
        _c("order_id", LONG, True),
        _c("ticket_id", LONG, True),
        _c("qty", LONG, True),
        _c("unit_price_cents", LONG, True),
    ),
    ("order_item_id",),
    foreign_keys=(
        ForeignKey("order_id", "purchases", "order_id"),
        ForeignKey("ticket_id", "ticket_tiers", "ticket_id"),
    ),
    checks=(
        Check("qty_positive", "qty <= 0"),
        Check("non_negative:unit_price_cents", "unit_price_cents < 0"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _c("payment_id", LONG, True),
        _c("order_id", LONG, True),
        _c("provider", TEXT, True, max_chars=40),
        _c("status", TEXT, True),
        _c("amount_cents", LONG, True),
        _c("created_at", TS, True, default=NOW),
    ),
    ("payment_id",),
    foreign_keys=(ForeignKey("order_id", "purchases", "order_id"),),
    checks=(Check("non_negative:amount_cents", "amount_cents < 0"),),
)

FEE_LEDGER = TableSpec(
    "fee_ledger",
    (
        _c("revenue_id", LONG, True),
        _c("order_id", LONG, True),
        _c("platform_fee_cents", LONG, True),
        _c("created_at", TS, True, default=NOW),
    ),
    ("revenue_id",),
    foreign_keys=(ForeignKey("order_id", "purchases", "order_id"),),
)

SNAPSHOT = (
    ORGANIZATIONS,
    ACCOUNTS,
    ORG_MEMBERS,
    EVENT_LISTINGS,
    TICKET_TIERS,
    PURCHASES,
    PURCHASE_LINES,
    PAYMENTS,
    FEE_LEDGER,
)
SNAPSHOT_BY_NAME = {s.name: s for s in SNAPSHOT}

# Raw request feeds, as submitted; request_id gives the handling order.
REGISTRATION_REQUESTS = TableSpec(
    "registration_requests",
    (
        _c("request_id", LONG, True),
        _c("requested_at", TS, True),
        _c("received_at", TS, True),
        _c("event_id", LONG),
        _c("full_name", TEXT),
        _c("email", TEXT),
        _c("student_id", TEXT),
        _c("payment_method", TEXT),
    ),
    ("request_id",),
)

EVENT_SUBMISSIONS = TableSpec(
    "event_submissions",
    (
        _c("request_id", LONG, True),
        _c("requested_at", TS, True),
        _c("is_admin", FLAG),
        _c("org_id", LONG),
        _c("title", TEXT),
        _c("description", TEXT),
        _c("venue", TEXT),
        _c("starts_at_text", TEXT),
        _c("price_text", TEXT),
        _c("quantity_text", TEXT),
    ),
    ("request_id",),
)

ORDER_ACTIONS = TableSpec(
    "order_actions",
    (
        _c("request_id", LONG, True),
        _c("requested_at", TS, True),
        _c("is_admin", FLAG),
        _c("org_id", LONG),
        _c("order_id", LONG),
        _c("action", TEXT),
    ),
    ("request_id",),
)

SIGN_IN_REQUESTS = TableSpec(
    "sign_in_requests",
    (
        _c("request_id", LONG, True),
        _c("requested_at", TS, True),
        _c("email", TEXT),
        _c("password_hash", TEXT),
    ),
    ("request_id",),
)

# Feeds that change the snapshot; sign-ins only read it.
FEEDS = (REGISTRATION_REQUESTS, EVENT_SUBMISSIONS, ORDER_ACTIONS)
FEEDS_BY_NAME = {s.name: s for s in FEEDS}
ALL_BY_NAME = {**SNAPSHOT_BY_NAME, **FEEDS_BY_NAME, SIGN_IN_REQUESTS.name: SIGN_IN_REQUESTS}
