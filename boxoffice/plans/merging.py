"""One account per person: accounts that share an email or a student id become one.

Emails and student ids are compared as the operational database does it,
ignoring case and accents.  Sharing is transitive: accounts linked through
any chain of equal emails and student ids are one person, who keeps the
account with the lowest user_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import text_key
from boxoffice.operators.components import connected_components
from boxoffice.operators.relations import as_table_rows
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def _same_text(accounts: DataFrame, column: str) -> DataFrame:
    """Links (a, b) from every account to the lowest user_id with the same text in ``column``.

    The shared texts are stored first, so that adaptive execution can split a
    text that very many accounts hold."""
    held = accounts.filter(F.col(column).isNotNull()).select(F.col("user_id").alias("a"), F.col(column).alias("held"))
    shared = stage(
        held.groupBy(text_key("held").alias("key"))
        .agg(F.min("a").alias("b"), F.max("a").alias("last"), F.min("held").alias("text"))
        .filter(F.col("last") > F.col("b"))
        .select("text", "b")
    )
    return held.join(shared, text_key("held") == text_key("text")).select("a", "b")


def merge_duplicate_accounts(t: Tables) -> tuple[Tables, DataFrame]:
    """The tables after the merge, and one row per account merged away.

    Purchases and memberships pass to the kept account.  Where that gives it
    two memberships in one organization, an OWNER role wins, then the role of
    the older account."""
    links = _same_text(t.accounts, "email").union(_same_text(t.accounts, "student_id"))
    merged = stage(
        connected_components(links)
        .filter(F.col("id") != F.col("component"))
        .select(F.col("id").alias("merged_id"), F.col("component").alias("kept_user_id"))
    )
    purchases = t.purchases.join(merged, F.col("buyer_user_id") == F.col("merged_id"), "left")
    members = t.org_members.join(merged, F.col("user_id") == F.col("merged_id"), "left")
    best = F.min(F.struct((F.upper("role") != "OWNER").alias("other"), "user_id", "role"))
    remaining = t.replace(
        accounts=t.accounts.join(merged, F.col("user_id") == F.col("merged_id"), "left_anti"),
        org_members=as_table_rows(
            "org_members",
            members.groupBy("org_id", F.coalesce("kept_user_id", "user_id").alias("holder"))
            .agg(best.alias("best"))
            .select("org_id", F.col("holder").alias("user_id"), F.col("best.role").alias("role")),
        ),
        purchases=purchases.withColumn("buyer_user_id", F.coalesce("kept_user_id", "buyer_user_id")).select(
            t.purchases.columns
        ),
    )
    moved = t.purchases.groupBy(F.col("buyer_user_id").alias("merged_id")).agg(F.count(F.lit(1)).alias("moved"))
    changes = merged.join(moved, "merged_id", "left").select(
        F.col("merged_id").alias("user_id"),
        "kept_user_id",
        F.coalesce("moved", F.lit(0)).cast("bigint").alias("purchases_moved"),
    )
    return remaining, changes
