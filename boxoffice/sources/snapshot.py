"""Typed scans of the snapshot tables and the request feeds.

A table is read from ``<base>/<name>.parquet``.  The file's own schema is
compared with the declared one before any data is read, so a missing
column or a column of another type stops the job with the table and
column named, instead of turning into a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from boxoffice.schema import ALL_BY_NAME, FEEDS, SNAPSHOT, TableSpec


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, spec: TableSpec | str) -> DataFrame:
    """Read one table under its declared schema, failing on any mismatch."""
    if isinstance(spec, str):
        spec = ALL_BY_NAME[spec]
    raw = spark.read.parquet(table_path(base, spec.name))
    found = {f.name: f.dataType for f in raw.schema.fields}
    for col in spec.columns:
        if col.name not in found:
            raise SchemaMismatch(f"{spec.name}: column {col.name} is missing")
        if found[col.name] != col.dtype:
            raise SchemaMismatch(
                f"{spec.name}: column {col.name} is {found[col.name].simpleString()}, "
                f"declared {col.dtype.simpleString()}"
            )
    return raw.select(*spec.column_names)


class Tables:
    """The nine operational tables of one snapshot.

    Tables given as DataFrames are used as they are; the others are read
    from the snapshot folder on first use, so a job reads (and checks the
    schema of) only the tables it touches.
    """

    NAMES = tuple(spec.name for spec in SNAPSHOT)

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        if loader is None and set(frames) != set(self.NAMES):
            raise TypeError("all nine tables are needed without a loader")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in self.NAMES]

    def replace(self, **changes: DataFrame) -> "Tables":
        return Tables(self._loader, **{**self._frames, **changes})


def _with_deltas(spark: SparkSession, base: str, deltas: tuple[str, ...], name: str) -> DataFrame:
    table = read_table(spark, base, name)
    for folder in deltas:
        try:
            added = read_table(spark, folder, name)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            continue  # this delta added no rows to the table
        table = table.unionByName(added)
    return table


def load_tables(spark: SparkSession, base: str, deltas: tuple[str, ...] | list[str] = ()) -> Tables:
    """Typed scan of the nine snapshot tables (each read on first use).

    ``deltas`` are folders of appended rows written by jobs run with the
    append-only layout; each table is the base table plus its rows in
    every delta folder that has it.  A delta folder without any table
    stops the load.
    """
    deltas = tuple(deltas)
    for folder in deltas:
        spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet")
    if not deltas:
        return Tables(lambda name: read_table(spark, base, name))
    return Tables(lambda name: _with_deltas(spark, base, deltas, name))


def load_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, ALL_BY_NAME[name])


def snapshot_row_counts(tables: Tables) -> DataFrame:
    """One row per table with the number of rows read, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_names() -> list[str]:
    return [s.name for s in FEEDS]
