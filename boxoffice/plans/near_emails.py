"""Accounts whose emails differ by a single typing error.

Two texts are one error apart only if they become equal by dropping one
character from one or both.  Emails are therefore joined on the texts that
are left when any one character is missing, which brings together close
ones only, however many emails share a domain or a first name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def mistyped_emails(emails: DataFrame) -> DataFrame:
    """Pairs (near, far) of distinct texts in ``email`` that are one typing error apart.

    An error adds, drops or replaces one character, or swaps two neighbours."""
    texts = emails.select("email", F.length("email").alias("n"))

    # Place 0 drops nothing: the whole text equals a longer one without a character.
    dropped = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n")))).select(
        "email", "n", "at", F.substring("email", F.col("at"), F.lit(1)).alias("gone"), F.xxhash64(_left("email", "at")).alias("rest")
    )
    other = dropped.select("rest", *[F.col(c).alias(f"other_{c}") for c in ("email", "n", "at", "gone")])
    same_length = (F.col("n") == F.col("other_n")) & (F.col("email") < F.col("other_email")) & (F.col("at") > 0) & (F.col("other_at") > 0)
    replaced = F.col("at") == F.col("other_at")
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("gone") == F.col("other_gone"))
    added = (F.col("n") + 1 == F.col("other_n")) & (F.col("at") == 0) & (F.col("other_at") > 0)
    # A text becomes many rows, so even a small table of emails is too large here to be sent to every task.
    found = dropped.join(other.hint("merge"), "rest").filter((same_length & (replaced | swapped)) | added)
    # Hashes only propose pairs; the texts decide.
    return found.filter(_left("email", "at") == _left("other_email", "other_at")).select(
        F.col("email").alias("near"), F.col("other_email").alias("far")
    ).distinct()


def _left(text: str, at: str) -> F.Column:
    """The text without its character at place ``at``; whole for place 0."""
    return F.expr(f"CASE WHEN {at} = 0 THEN {text} ELSE concat(left({text}, {at} - 1), substring({text}, {at} + 1)) END")


def mistyped_accounts(t: Tables) -> DataFrame:
    """Pairs of accounts whose emails, in lower case, are one typing error apart."""
    accounts = t.accounts.filter(F.col("email").isNotNull()).select("user_id", "email", F.lower("email").alias("key"))
    pairs = stage(mistyped_emails(accounts.select(F.col("key").alias("email")).distinct()))
    one = accounts.select(F.col("key").alias("near"), F.struct("user_id", "email").alias("one"))
    other = accounts.select(F.col("key").alias("far"), F.struct("user_id", "email").alias("other"))
    met = pairs.join(one, "near").join(other, "far").select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    return met.select(
        F.col("a.user_id"), F.col("b.user_id").alias("other_user_id"), F.col("a.email"), F.col("b.email").alias("other_email")
    )
