"""Copying the nine tables from the operational database into the lake.

Each table is read over JDBC in parallel slices of its primary key (the
first key column for the composite org_members key): Spark issues one
range query per slice, so no single connection streams a whole table.
Rows are cast to the declared schema (unsigned integers arrive as bigint,
DATETIME as timestamps without zone) and written as
``<out>/<table>.parquet``, the layout every other job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.schema import SNAPSHOT, TableSpec
from boxoffice.sources.sink import write_table


#: Tables that the operational database calls by another name.
SOURCE_NAMES = {
    "accounts": "users",
    "event_listings": "events",
    "ticket_tiers": "tickets",
    "purchases": "orders",
    "purchase_lines": "order_items",
    "fee_ledger": "revenue",
}

#: Rows fetched at a time, so that no executor holds a whole slice.  MySQL's driver needs the cursor option for it.
READ_OPTIONS = {"fetchsize": "10000", "useCursorFetch": "true", "preferTimestampNTZ": "true"}


def source_table(spec: TableSpec) -> str:
    return SOURCE_NAMES.get(spec.name, spec.name)


def _bounds(spark: SparkSession, url: str, props: dict, spec: TableSpec) -> tuple[int, int] | None:
    key = spec.primary_key[0]
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source_table(spec)}")
        .options(**props)
        .load()
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_operational_table(
    spark: SparkSession, url: str, props: dict, spec: TableSpec, slices: int
) -> DataFrame:
    """One table over JDBC, read in ``slices`` primary-key ranges, under its declared types."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table(spec)).options(**READ_OPTIONS, **props)
    bounds = _bounds(spark, url, props, spec)
    if bounds is not None:
        lo, hi = bounds
        reader = (
            reader.option("partitionColumn", spec.primary_key[0])
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, min(slices, hi - lo + 1))))
        )
    df = reader.load()
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def import_operational_tables(
    spark: SparkSession, url: str, props: dict, out: str, slices: int = 64
) -> DataFrame:
    """Copy all nine tables; returns one row per table with the rows copied."""
    counts = []
    for spec in SNAPSHOT:
        write_table(read_operational_table(spark, url, props, spec, slices), out, spec.name)
        counts.append((spec.name, spark.read.parquet(f"{out}/{spec.name}.parquet").count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
