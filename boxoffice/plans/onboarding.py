"""Bulk organizer sign-up.

Each accepted request creates a non-admin owner account named after the
organization, the organization itself and an OWNER membership.  Requests
are judged in request_id order: an email already used by an account, or
by an earlier accepted request, ignoring case and accents, is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.labels import owner_name
from boxoffice.functions.text import char_len, text_key
from boxoffice.operators.ids import assign_ids, drop_replays, last_id
from boxoffice.operators.relations import as_table_rows, email_in_use
from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

# The owner's full_name is the org name plus " Admin" and must fit 120 characters.
MAX_ORG_NAME = 114


@dataclass(frozen=True)
class Onboarding:
    outcomes: DataFrame
    tables: Tables
    appended: dict[str, DataFrame]  # only the new rows, per table


def onboard_organizations(t: Tables, requests: DataFrame) -> Onboarding:
    """``requests``: request_id, org_name, email, password_hash."""
    req = email_in_use(t, drop_replays(requests).withColumn("_email", text_key("email")), "_email")
    complete = F.col("org_name").isNotNull() & F.col("email").isNotNull()
    fits = char_len("org_name") <= MAX_ORG_NAME
    claims = req.filter(complete & ~F.col("email_used") & fits).groupBy("_email").agg(
        F.min("request_id").alias("_winner")
    )
    judged = req.join(claims, "_email", "left").withColumn(
        "outcome",
        F.when(~complete, F.lit("INVALID_FIELD"))
        .when(F.col("email_used") | (F.col("_winner") < F.col("request_id")), F.lit("EMAIL_TAKEN"))
        .when(~fits, F.lit("INVALID_FIELD"))
        .otherwise(F.lit("ACCEPTED")),
    )
    accepted = judged.filter(F.col("outcome") == "ACCEPTED")
    user_base = last_id(t, "accounts")
    org_base = last_id(t, "organizations")
    accepted = stage(
        assign_ids(accepted, ["request_id"], "_n", 0).select(
            "*",
            (F.lit(user_base) + F.col("_n")).alias("user_id"),
            (F.lit(org_base) + F.col("_n")).alias("org_id"),
            owner_name(F.col("org_name")).alias("owner_name"),
        )
    )

    rejected = judged.filter(F.col("outcome") != "ACCEPTED").select(
        "request_id", "outcome", F.lit(None).cast("string").alias("owner_name"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("bigint").alias("org_id"),
    )
    outcomes = accepted.select("request_id", "outcome", "owner_name", "user_id", "org_id").unionByName(rejected)

    appended = {
        "accounts": as_table_rows(
            "accounts", accepted.select("user_id", F.col("owner_name").alias("full_name"), "email", "password_hash")
        ),
        "organizations": as_table_rows("organizations", accepted.select("org_id", "org_name")),
        "org_members": as_table_rows("org_members", accepted.select("org_id", "user_id", F.lit("OWNER").alias("role"))),
    }
    tables = t.replace(**{name: getattr(t, name).unionByName(rows) for name, rows in appended.items()})
    return Onboarding(outcomes, tables, appended)
