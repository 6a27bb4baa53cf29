"""New keys for appended rows, and replay removal for request feeds.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id`` depends on partitioning and leaves gaps.
:func:`assign_ids` numbers rows without either: it range-partitions the
rows on the ordering columns, counts each range (one small row per
range), turns the counts into offsets and numbers rows within their
range.  Ranges are balanced by Spark's sampling, so no task receives a
disproportionate share, and the small offset table has a proven size
bound (the number of ranges, at most the shuffle partition count), which
makes broadcasting it safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.schema import SNAPSHOT, SNAPSHOT_BY_NAME
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def drop_replays(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Keep one row per request id; replays repeat the very same row."""
    return requests.dropDuplicates([key])


def store_once_each(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``requests`` without replays, stored.

    Grouping rows that hold texts means sorting them all, so only the rows of
    ids that come repeatedly are grouped. ``requests`` is read several times."""
    repeated = stage(requests.groupBy(F.col(key).alias("_again")).count().filter("count > 1").select("_again"))
    again = F.col(key).eqNullSafe(F.col("_again"))
    single = requests.join(repeated, again, "left_anti")
    return stage(single.unionByName(drop_replays(requests.join(repeated, again, "left_semi"), key)))


def last_id(t: Tables, table: str, named: DataFrame | None = None) -> int:
    """Largest key of ``table`` in use, 0 if there is none (a single scalar).

    Ids that other tables refer to count as used even where the row itself
    is missing, so a new row never takes over what belonged to a lost one.
    So do the ids in ``named``, a single column, such as those that requests
    still to be handled refer to.
    """
    used = [(table, SNAPSHOT_BY_NAME[table].primary_key[0])]
    used += [(spec.name, fk.column) for spec in SNAPSHOT for fk in spec.foreign_keys if fk.parent == table]
    highest = [getattr(t, name).agg(F.max(column).alias("last")) for name, column in used]
    if named is not None:
        highest.append(named.agg(F.max(named.columns[0]).alias("last")))
    found = reduce(DataFrame.union, highest).agg(F.max("last")).first()[0]
    return int(found) if found is not None else 0


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    start_after: int,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, + 2, ... following ``order_by``.

    ``order_by`` must identify rows uniquely, so the numbering is the
    same on every run and after any recomputation.
    """
    # Without an explicit count, adaptive execution merges small ranges into
    # fewer partitions; merged partitions stay contiguous and in range order.
    split = df.repartitionByRange(ranges, *order_by) if ranges else df.repartitionByRange(*order_by)
    # Store the range assignment once; both the counts and the numbering read it.
    ranged = stage(split.withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(*order_by)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_range", "_offset")
    )



def number_within(df: DataFrame, group: str, order_by: list[str], place_col: str) -> DataFrame:
    """Add ``place_col`` = 1, 2, ... within each ``group``, following ``order_by``.

    Works like :func:`assign_ids`: a group may span many ranges, so one that
    holds most rows is numbered by many tasks.  ``order_by`` must identify a
    group's rows uniquely.
    """
    ranged = stage(df.repartitionByRange(group, *order_by).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_range").orderBy(*order_by)
    return (
        ranged.join(offsets, [group, "_range"])
        .withColumn(place_col, F.col("_offset") + F.row_number().over(within))
        .drop("_range", "_offset")
    )
