"""What changed between two snapshots, and which prices were valid when.

Snapshots are complete copies of the tables taken at different times. Comparing
two of them yields the old and new images of all changed rows, which is what
:class:`boxoffice.plans.incremental.ReportStore` merges. A series of dated
snapshots yields the periods in which each tier had each price.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.plans.integrity import row_key
from boxoffice.schema import SNAPSHOT, TableSpec
from boxoffice.sources.snapshot import Tables


def changed_images(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two versions of one table that differ, as (image, copies, *columns).

    ``image`` is 'old' for rows that are gone and 'new' for rows that came, and
    ``copies`` says how many of equal rows did. Rows are compared whole, so that
    missing and repeated keys need no care, and equal rows cancel out before any
    key is looked at."""
    marked = old.select("*", F.lit(-1).alias("_n")).unionByName(new.select("*", F.lit(1).alias("_n")))
    differing = marked.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    return differing.select(F.when(F.col("_n") < 0, "old").otherwise("new").alias("image"), F.abs("_n").alias("copies"), *old.columns)


def row_changes(images: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary key with changed rows: what happened to it, and in which columns.

    ``changed_columns`` is null unless the change turned one row into one other.
    Rows whose key has a null can't be matched: those that came are counted in
    one row as INSERTED, those that are gone in another as DELETED."""
    is_old = F.col("image") == "old"
    row = F.struct(*spec.column_names)
    unmatched = F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.primary_key]), F.col("image"))
    keyed = images.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(spec.primary_key)], unmatched.alias("_unmatched")).agg(
        F.first(row_key(spec)).alias("row_key"),
        F.coalesce(F.sum(F.when(is_old, F.col("copies"))), F.lit(0)).alias("old_rows"),
        F.coalesce(F.sum(F.when(~is_old, F.col("copies"))), F.lit(0)).alias("new_rows"),
        F.max(F.when(is_old, row)).alias("_old"),
        F.max(F.when(~is_old, row)).alias("_new"),
    )
    change = F.when(F.col("old_rows") == 0, "INSERTED").when(F.col("new_rows") == 0, "DELETED").otherwise("UPDATED")
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in spec.column_names]
    single = (F.col("old_rows") == 1) & (F.col("new_rows") == 1)
    return keyed.select(
        F.lit(spec.name).alias("table_name"), "row_key", change.alias("change"),
        F.when(single, F.array_compact(F.array(*differing))).alias("changed_columns"), "old_rows", "new_rows",
    )


def snapshot_images(before: Tables, after: Tables) -> dict[str, DataFrame]:
    """The changed rows of every table, by table name."""
    return {spec.name: changed_images(getattr(before, spec.name), getattr(after, spec.name)) for spec in SNAPSHOT}


def price_periods(snapshots: list[tuple[dt.datetime, DataFrame]]) -> DataFrame:
    """One row per tier with the prices that dated ``ticket_tiers`` snapshots show for it.

    ``prices`` lists (since, price_cents) by time. A snapshot says what is valid from
    its time until the next one; a tier that a snapshot lacks has no price then, which
    shows as a null. Of repeated tiers in one snapshot the lowest price counts. The
    list is as long as there are snapshots, however often a tier was sold."""
    times = F.array(*[F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz") for at, _ in snapshots])
    seen = [tiers.select("ticket_id", "price_cents", F.lit(i).alias("at")) for i, (_, tiers) in enumerate(snapshots)]
    found = [F.min(F.when(F.col("at") == i, F.col("price_cents"))).alias(f"p{i}") for i in range(len(snapshots))]
    prices = F.array(*[f"p{i}" for i in range(len(snapshots))])
    listed = F.arrays_zip(times.alias("since"), prices.alias("price_cents"))
    return (
        reduce(DataFrame.unionByName, seen)
        .filter(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(*found)
        .select("ticket_id", F.array_sort(listed).alias("prices"))
    )


def price_at_purchase(t: Tables, periods: DataFrame) -> DataFrame:
    """Every purchase line with the price its tier had when the order was made.

    ``listed_cents`` is null where no snapshot is old enough or the tier had no price
    at that time; ``diff_cents`` is what the buyer paid above it per ticket. Lines
    without an order are left out, as nothing dates them. Each line meets one row
    per tier, so a tier with very many sales makes no more work than others."""
    lines = t.purchase_lines.select("order_item_id", "order_id", "ticket_id", "unit_price_cents")
    dated = lines.join(t.purchases.select("order_id", F.col("created_at").alias("ordered_at")), "order_id")
    valid = F.filter("prices", lambda p: p["since"] <= F.col("ordered_at"))
    listed = F.try_element_at(valid, F.lit(-1))["price_cents"]
    return (
        dated.join(periods, "ticket_id", "left")
        .select("order_item_id", "ticket_id", "ordered_at", "unit_price_cents", listed.alias("listed_cents"))
        .withColumn("diff_cents", F.col("unit_price_cents") - F.col("listed_cents"))
    )
