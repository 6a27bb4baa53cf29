"""Writing results: new folders only, never over an input.

Jobs that change tables write the complete new table set into a fresh
folder; callers switch to it only after the write succeeded.  When no
folder is given, a new one is made under ``boxoffice.output.dir`` or the
shared folder the cluster names in ``spark.checkpoint.dir``.  Staged
intermediates go to ``<spark.checkpoint.dir>/boxoffice-stage/``, scratch
space that an expiry policy on that folder may clear once jobs finish.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from boxoffice.sources.snapshot import Tables, table_path


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder configured for this session.

    A session that runs in one process gets a temporary folder where none is
    configured; on a cluster that is an error."""
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="boxoffice-"))
        found = context.getCheckpointDir()
    if not found:
        raise ValueError(
            "spark.checkpoint.dir is not set; configure a shared folder or pass an output folder"
        )
    return found.rstrip("/")


# Session setting naming the folder under which jobs put their outputs.
OUTPUT_ROOT_CONF = "boxoffice.output.dir"


def new_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for ``job`` under the session's
    ``boxoffice.output.dir`` or, without it, under the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or f"{shared_dir(spark)}/boxoffice-output"
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, base: str, name: str) -> str:
    """Write one table as ``<base>/<name>.parquet``; fails if it exists."""
    path = table_path(base, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: Tables, base: str, only: list[str] | None = None) -> str:
    """Persist a table set (or the listed tables of it) into a new folder."""
    for name in only or Tables.NAMES:
        write_table(getattr(tables, name), base, name)
    return base


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared folder and
    read it back: later steps start from stored rows instead of
    recomputing (or, on executor loss, re-running) the whole lineage.

    Unlike ``DataFrame.checkpoint()``, which computes its input once to
    count it and again to save it, this computes it once."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/boxoffice-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so several outputs share one result
    and later stages do not recompute its lineage."""
    write_table(df, base, name)
    return spark.read.schema(df.schema).parquet(table_path(base, name))
