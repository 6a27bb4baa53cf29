"""Sign-in emails resolved to the acting principal.

An email finds the account whose email matches ignoring case and
accents and that has a password hash (the lowest user_id if several).
Admins act for no organization; anyone else acts for their membership
with the lowest org_id, whatever the role.  Passwords are checked only for
sign-in attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import text_key
from boxoffice.operators.chain import first_membership
from boxoffice.operators.ids import drop_replays
from boxoffice.operators.relations import look_up
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables


def sign_in_accounts(t: Tables) -> DataFrame:
    """One account per email key among accounts that can sign in."""
    usable = t.accounts.filter(
        F.col("email").isNotNull() & F.col("password_hash").isNotNull() & (F.col("password_hash") != "")
    )
    first = usable.groupBy(text_key("email").alias("_email")).agg(
        F.min(F.struct("user_id", "is_admin")).alias("acct")
    )
    return first.select(
        "_email",
        F.col("acct.user_id").alias("user_id"),
        F.coalesce(F.col("acct.is_admin"), F.lit(False)).alias("is_admin"),
    )


def resolve_principals(t: Tables, requests: DataFrame) -> DataFrame:
    """Per request (request_id, email): user_id, is_admin and acting org_id."""
    memberships = first_membership(t).select("user_id", F.col("org_id").alias("member_org_id"))
    principals = sign_in_accounts(t).join(memberships, "user_id", "left")
    return look_up(requests.select("request_id", text_key("email").alias("_email")), principals, ["_email"]).select(
        "request_id",
        "user_id",
        "is_admin",
        F.when(~F.col("is_admin"), F.col("member_org_id")).alias("org_id"),
    )


def sign_in_attempts(t: Tables, attempts: DataFrame) -> DataFrame:
    """Per attempt its outcome and, where it succeeds, the principal signed in.

    The account to try is settled once per email and stored, so that adaptive
    execution can split the attempts on an email under attack."""
    memberships = first_membership(t).select("user_id", F.col("org_id").alias("member_org_id"))
    can_sign_in = F.col("password_hash") != ""
    tried = F.min(F.when(can_sign_in, F.struct("user_id", "password_hash", "is_admin")))
    known = stage(
        t.accounts.filter(F.col("email").isNotNull())
        .groupBy(text_key("email").alias("_email"))
        .agg(F.min("email").alias("known_email"), tried.alias("tried"))
        .select("known_email", "tried.user_id", "tried.is_admin", F.col("tried.password_hash").alias("right_hash"))
        .join(memberships, "user_id", "left")
    )
    outcome = (
        F.when(F.col("known_email").isNull(), "UNKNOWN_EMAIL")
        .when(F.col("right_hash").isNull(), "NO_PASSWORD")
        .when(F.col("password_hash") == F.col("right_hash"), "SIGNED_IN")
        .otherwise("WRONG_PASSWORD")
    )
    signed_in = F.col("outcome") == "SIGNED_IN"
    is_admin = F.coalesce("is_admin", F.lit(False))
    return (
        drop_replays(attempts)
        .join(known, text_key("email") == text_key("known_email"), "left")
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "outcome",
            F.when(signed_in, F.col("user_id")).alias("user_id"),
            F.when(signed_in, is_admin).alias("is_admin"),
            F.when(signed_in & ~is_admin, F.col("member_org_id")).alias("org_id"),
        )
    )
