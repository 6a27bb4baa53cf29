"""Table-wide integrity checks, deletions and the clean/quarantine split.

The operational schema declares NOT NULL columns, text limits, unsigned
ranges, CHECK rules, primary and unique keys and foreign keys; the
exported snapshot may break any of them.  The checks here read those
declarations from :mod:`boxoffice.schema` and report violations with the
offending row's primary key as text.

Row-local rules run as one projection per table.  Key rules reduce the
table per key first (groupBy) and join the few offending keys back, so a
key held by a large share of rows never lands in a single window task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import byte_len, char_len, text_key
from boxoffice.schema import (
    ACCOUNTS,
    ORG_MEMBERS,
    PAYMENT_STATUSES,
    PAYMENTS,
    PURCHASES,
    SNAPSHOT,
    SNAPSHOT_BY_NAME,
    UINT32_MAX,
    TableSpec,
)
from boxoffice.schema import LONG as LONG_TYPE
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(spec: TableSpec) -> Column:
    """The primary key as text; composite keys joined by ','; null if any part is null."""
    parts = [F.col(c).cast("string") for c in spec.primary_key]
    if len(parts) == 1:
        return parts[0]
    return F.concat(*[p for i, part in enumerate(parts) for p in ((F.lit(","), part) if i else (part,))])


def key_name(columns: tuple[str, ...]) -> str:
    return ",".join(columns)


# ---------------------------------------------------------------- row rules


def domain_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """(rule, broken) pairs for NOT NULL, text limits, ranges and status."""
    rules: list[tuple[str, Column]] = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.required:
            rules.append((f"not_null:{c.name}", col.isNull()))
        if c.max_chars is not None:
            rules.append((f"too_long:{c.name}", char_len(col) > c.max_chars))
        if c.max_bytes is not None:
            rules.append((f"too_long:{c.name}", byte_len(col) > c.max_bytes))
        if c.dtype == LONG_TYPE:
            rules.append((f"out_of_range:{c.name}", (col < 0) | (col > UINT32_MAX)))
    if spec is PAYMENTS:
        rules.append(("bad_status", ~F.col("status").isin(*PAYMENT_STATUSES)))
    return rules


def check_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(chk.rule, F.expr(chk.sql)) for chk in spec.checks]


def _broken(rules: list[tuple[str, Column]]) -> Column:
    """Array of the rules a row breaks; a rule on null inputs is not broken."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules])
    )


def _row_rule_violations(t: Tables, rules_of) -> DataFrame:
    frames = []
    for spec in SNAPSHOT:
        rules = rules_of(spec)
        if not rules:
            continue
        df = getattr(t, spec.name)
        frames.append(
            df.select(row_key(spec).alias("row_key"), F.explode(_broken(rules)).alias("rule")).select(
                F.lit(spec.name).alias("table_name"), "row_key", "rule"
            )
        )
    return _union(frames)


def domain_violations(t: Tables) -> DataFrame:
    """One row per row and broken domain rule (null, length, range, status)."""
    return _row_rule_violations(t, domain_rules)


def check_violations(t: Tables) -> DataFrame:
    """One row per row and broken CHECK rule."""
    return _row_rule_violations(t, check_rules)


# ---------------------------------------------------------------- key rules


def _key_columns(spec: TableSpec, columns: tuple[str, ...]) -> list[Column]:
    return [
        (text_key(c) if c in spec.text_keys else F.col(c)).alias(f"_k{i}")
        for i, c in enumerate(columns)
    ]


def _all_keys(spec: TableSpec) -> list[tuple[str, ...]]:
    return [spec.primary_key, *spec.unique_keys]


def duplicate_groups(df: DataFrame, spec: TableSpec, columns: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` (with ``_k*`` key columns) whose key is shared, with group size.

    Rows with a null key part never collide.  The per-key counts are
    partial-aggregated; only keys held by two or more rows join back.
    """
    keyed = df.select("*", *_key_columns(spec, columns))
    names = [f"_k{i}" for i in range(len(columns))]
    keyed = keyed.dropna(subset=names)
    dups = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return keyed.join(dups, names).drop(*names)


def unique_violations(t: Tables) -> DataFrame:
    """Rows in groups of two or more rows with equal primary or unique key."""
    frames = []
    for spec in SNAPSHOT:
        df = getattr(t, spec.name)
        for columns in _all_keys(spec):
            frames.append(
                duplicate_groups(df, spec, columns).select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(key_name(columns)).alias("key_name"),
                    row_key(spec).alias("row_key"),
                    F.col("group_size").cast("bigint").alias("group_size"),
                )
            )
    return _union(frames)


def missing_parents(t: Tables, spec: TableSpec) -> DataFrame:
    """(fk, missing): every value that the table's foreign keys name and no parent row has, once per key."""
    parts = []
    for i, fk in enumerate(spec.foreign_keys):
        named = getattr(t, spec.name).select(F.col(fk.column).alias("missing")).dropna().distinct()
        parents = getattr(t, fk.parent).select(F.col(fk.parent_column).alias("missing"))
        parts.append(named.join(parents, "missing", "left_anti").select(F.lit(i).alias("fk"), "missing"))
    return _union(parts)


def orphan_rows(t: Tables) -> DataFrame:
    """Rows whose non-null foreign key matches no parent key.

    Parents are joined as they are, without removing repeats, so that
    adaptive execution can split the rows of a hot key.
    """
    frames = []
    for spec in SNAPSHOT:
        df = getattr(t, spec.name)
        for fk in spec.foreign_keys:
            parents = getattr(t, fk.parent).select(F.col(fk.parent_column).alias("_parent"))
            frames.append(
                df.filter(F.col(fk.column).isNotNull())
                .join(parents, F.col(fk.column) == F.col("_parent"), "left_anti")
                .select(
                    F.lit(spec.name).alias("table_name"),
                    row_key(spec).alias("row_key"),
                    F.lit(fk.column).alias("fk_column"),
                    F.col(fk.column).alias("missing_value"),
                )
            )
    return _union(frames)


# ---------------------------------------------------------------- clean split


def annotate(t: Tables, spec: TableSpec) -> DataFrame:
    """The table with a ``reasons`` array: every declared rule the row breaks.

    Unique and foreign-key findings come from left joins against one row
    per offending key, so every input row, repeats included, keeps its
    own annotated row.
    """
    df = getattr(t, spec.name)
    flags: list[Column] = [_broken(domain_rules(spec) + check_rules(spec))]
    for i, columns in enumerate(_all_keys(spec)):
        keyed = df.select(*_key_columns(spec, columns))
        names = [f"_k{j}" for j in range(len(columns))]
        dups = (
            keyed.dropna(subset=names)
            .groupBy(*names)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter("_n > 1")
            .select(*[F.col(n).alias(f"_u{i}_{j}") for j, n in enumerate(names)], F.lit(True).alias(f"_dup{i}"))
        )
        cond = reduce(
            lambda a, b: a & b,
            [
                (text_key(c) if c in spec.text_keys else F.col(c)) == F.col(f"_u{i}_{j}")
                for j, c in enumerate(columns)
            ],
        )
        df = df.join(dups, cond, "left").drop(*[f"_u{i}_{j}" for j in range(len(columns))])
        flags.append(F.array(F.when(F.col(f"_dup{i}"), F.lit(f"unique:{key_name(columns)}"))))
    # Stored first, so that the few missing values are joined and rows of a hot key stay where they are.
    missing = stage(missing_parents(t, spec)) if spec.foreign_keys else None
    for i, fk in enumerate(spec.foreign_keys):
        lost = missing.filter(F.col("fk") == i).select(F.col("missing").alias(f"_lost{i}"))
        df = df.join(lost, F.col(fk.column) == F.col(f"_lost{i}"), "left")
        flags.append(F.array(F.when(F.col(f"_lost{i}").isNotNull(), F.lit(f"orphan:{fk.column}"))))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.concat(*flags))))
    return df.select(*spec.column_names, reasons.alias("reasons"))


def quarantine_keys(annotated: DataFrame, spec: TableSpec) -> DataFrame:
    return annotated.filter(F.size("reasons") > 0).select(
        F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), "reasons"
    )


# ---------------------------------------------------------------- deletions


def _distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).dropna().distinct()


def restricted(t: Tables) -> dict[str, DataFrame]:
    """Rows that cannot be deleted because sold lines hang below them."""
    sold = _distinct_keys(t.purchase_lines, "ticket_id")
    tiers = t.ticket_tiers.join(sold, "ticket_id", "left_semi")
    events = t.event_listings.join(_distinct_keys(tiers, "event_id"), "event_id", "left_semi")
    orgs = t.organizations.join(_distinct_keys(events, "org_id"), "org_id", "left_semi")
    return {"ticket_tiers": tiers, "event_listings": events, "organizations": orgs}


def restricted_deletes(t: Tables) -> DataFrame:
    """Tiers, events and organizations that sold lines keep from deletion."""
    frames = [
        df.select(F.lit(name).alias("table_name"), row_key(SNAPSHOT_BY_NAME[name]).alias("row_key"))
        for name, df in restricted(t).items()
    ]
    return _union(frames).distinct()


def _removed(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("table_name"), row_key(SNAPSHOT_BY_NAME[name]).alias("row_key"))


def delete_cascade(t: Tables, orgs: DataFrame, orders: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete organizations and orders with their dependents.

    ``orgs`` and ``orders`` hold the requested ``org_id`` / ``order_id``
    values; those that no row has are ignored.  Organizations that sold
    tickets (judged on the input) stay.
    Returns the remaining tables and one row per removed row.
    """
    blocked = _distinct_keys(restricted(t)["organizations"], "org_id")
    known = t.organizations.join(_distinct_keys(orgs, "org_id"), "org_id", "left_semi")
    org_keys = _distinct_keys(known, "org_id").join(blocked, "org_id", "left_anti")
    gone_orgs = t.organizations.join(org_keys, "org_id", "left_semi")
    gone_members = t.org_members.join(org_keys, "org_id", "left_semi")
    gone_events = t.event_listings.join(org_keys, "org_id", "left_semi")
    event_keys = _distinct_keys(gone_events, "event_id")
    gone_tiers = t.ticket_tiers.join(event_keys, "event_id", "left_semi")

    order_keys = _distinct_keys(t.purchases.join(_distinct_keys(orders, "order_id"), "order_id", "left_semi"), "order_id")
    gone_purchases = t.purchases.join(order_keys, "order_id", "left_semi")
    gone_lines = t.purchase_lines.join(order_keys, "order_id", "left_semi")
    gone_payments = t.payments.join(order_keys, "order_id", "left_semi")
    gone_fees = t.fee_ledger.join(order_keys, "order_id", "left_semi")

    remaining = t.replace(
        organizations=t.organizations.join(org_keys, "org_id", "left_anti"),
        org_members=t.org_members.join(org_keys, "org_id", "left_anti"),
        event_listings=t.event_listings.join(org_keys, "org_id", "left_anti"),
        ticket_tiers=t.ticket_tiers.join(event_keys, "event_id", "left_anti"),
        purchases=t.purchases.join(order_keys, "order_id", "left_anti"),
        purchase_lines=t.purchase_lines.join(order_keys, "order_id", "left_anti"),
        payments=t.payments.join(order_keys, "order_id", "left_anti"),
        fee_ledger=t.fee_ledger.join(order_keys, "order_id", "left_anti"),
    )
    removed = _union(
        [
            _removed("organizations", gone_orgs),
            _removed("org_members", gone_members),
            _removed("event_listings", gone_events),
            _removed("ticket_tiers", gone_tiers),
            _removed("purchases", gone_purchases),
            _removed("purchase_lines", gone_lines),
            _removed("payments", gone_payments),
            _removed("fee_ledger", gone_fees),
        ]
    ).distinct()
    return remaining, removed


def delete_events(t: Tables, events: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete events with their tiers, except those with a sold ticket.

    ``events`` holds the requested ``event_id`` values; those that no event
    has are ignored.  Returns the remaining tables and one row per event
    asked for: event_id, deleted, tiers_removed.
    """
    asked = _distinct_keys(t.event_listings.join(_distinct_keys(events, "event_id"), "event_id", "left_semi"), "event_id")
    tiers = t.ticket_tiers.select("ticket_id", "event_id").join(asked, "event_id", "left_semi")
    sold = _distinct_keys(tiers.join(t.purchase_lines.select("ticket_id"), "ticket_id", "left_semi"), "event_id")
    gone = asked.join(sold, "event_id", "left_anti")
    removed = tiers.join(gone, "event_id", "left_semi").groupBy("event_id").agg(F.count(F.lit(1)).alias("tiers_removed"))
    result = (
        asked.join(gone.withColumn("deleted", F.lit(True)), "event_id", "left")
        .join(removed, "event_id", "left")
        .select("event_id", F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("tiers_removed", F.lit(0)).cast("bigint").alias("tiers_removed"))
    )
    remaining = t.replace(
        event_listings=t.event_listings.join(gone, "event_id", "left_anti"),
        ticket_tiers=t.ticket_tiers.join(gone, "event_id", "left_anti"),
    )
    return remaining, result


def delete_users(t: Tables, users: DataFrame) -> tuple[Tables, DataFrame]:
    """Erase accounts and their memberships; their orders stay with no buyer."""
    keys = _distinct_keys(t.accounts.join(_distinct_keys(users, "user_id"), "user_id", "left_semi"), "user_id")
    gone = keys.select(F.col("user_id").alias("_gone"), F.lit(True).alias("_is_gone"))
    purchases = t.purchases.join(gone, F.col("buyer_user_id") == F.col("_gone"), "left")
    cleared = purchases.filter(F.col("_is_gone").isNotNull())
    remaining = t.replace(
        accounts=t.accounts.join(keys, "user_id", "left_anti"),
        org_members=t.org_members.join(keys, "user_id", "left_anti"),
        purchases=purchases.select(
            "order_id",
            F.when(F.col("_is_gone").isNull(), F.col("buyer_user_id")).cast("bigint").alias("buyer_user_id"),
            "email",
            "created_at",
        ),
    )
    changes = _union(
        [
            t.accounts.join(keys, "user_id", "left_semi").select(
                F.lit("accounts").alias("table_name"), row_key(ACCOUNTS).alias("row_key"), F.lit("deleted").alias("change")
            ),
            t.org_members.join(keys, "user_id", "left_semi").select(
                F.lit("org_members").alias("table_name"), row_key(ORG_MEMBERS).alias("row_key"), F.lit("deleted").alias("change")
            ),
            cleared.select(
                F.lit("purchases").alias("table_name"), row_key(PURCHASES).alias("row_key"), F.lit("buyer_cleared").alias("change")
            ),
        ]
    ).distinct()
    return remaining, changes

