"""Staff pay/cancel actions on orders.

Admins may act on any order, organizers only on orders whose first
reachable line belongs to one of their organization's events; organization
0 stands for no organization and may act on none.  ``pay``
marks every payment of the order SUCCEEDED and ``cancel`` marks them
FAILED; other action texts change nothing.  When several authorized
actions hit one order, the one with the highest request_id decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators.chain import order_owner
from boxoffice.operators.ids import drop_replays
from boxoffice.sources.snapshot import Tables

# Action texts that change payments (compared exactly) and the status they set.
ACTION_STATUS = {"pay": "SUCCEEDED", "cancel": "FAILED"}


def authorize_order_actions(t: Tables, actions: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """One row per request: request_id, order_id, owner_org_id, outcome (+ action)."""
    req = drop_replays(actions)
    if owners is None:
        # Only the lines of the orders asked for matter.
        asked = req.select("order_id").dropna().distinct()
        owners = order_owner(
            t.replace(
                purchases=t.purchases.join(asked, "order_id", "left_semi"),
                purchase_lines=t.purchase_lines.join(asked, "order_id", "left_semi"),
            )
        )
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    owner = F.col("owner_org_id")
    own_order = (F.col("org_id") != 0) & (F.col("org_id") == owner)
    outcome = (
        F.when(F.col("order_id").isNull() | F.col("action").isNull(), F.lit("INVALID_FIELD"))
        .when(owner.isNull(), F.lit("ORDER_NOT_FOUND"))
        .when(~admin & ~F.coalesce(own_order, F.lit(False)), F.lit("UNAUTHORIZED"))
        .otherwise(F.lit("AUTHORIZED"))
    )
    return req.join(owners.select("order_id", "owner_org_id"), "order_id", "left").select(
        "request_id", "order_id", "owner_org_id", outcome.alias("outcome"), "action"
    )


def action_outcomes(authorized: DataFrame) -> DataFrame:
    """Per request: the authorization outcome, or NO_OP for another action text."""
    effective = F.col("action").isin(*ACTION_STATUS)
    return authorized.select(
        "request_id",
        "order_id",
        F.when((F.col("outcome") == "AUTHORIZED") & ~effective, F.lit("NO_OP"))
        .otherwise(F.col("outcome"))
        .alias("outcome"),
    )


def new_status() -> F.Column:
    return F.coalesce(*[F.when(F.col("action") == a, F.lit(s)) for a, s in ACTION_STATUS.items()])


def order_decisions(authorized: DataFrame) -> DataFrame:
    """Per order, the status set by its effective request with the highest request_id."""
    effective = authorized.filter(
        (F.col("outcome") == "AUTHORIZED") & F.col("action").isin(*ACTION_STATUS)
    )
    return effective.groupBy("order_id").agg(
        F.max(F.struct("request_id", new_status().alias("status"))).alias("last")
    ).select("order_id", F.col("last.request_id").alias("request_id"), F.col("last.status").alias("new_status"))


def apply_decisions(payments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Payments with the decided status on every payment of a decided order."""
    return payments.join(decisions.select("order_id", "new_status"), "order_id", "left").select(
        "payment_id",
        "order_id",
        "provider",
        F.coalesce(F.col("new_status"), F.col("status")).alias("status"),
        "amount_cents",
        "created_at",
    )


def apply_payment_actions(t: Tables, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New payments table and one outcome per request."""
    authorized = authorize_order_actions(t, actions)
    return apply_decisions(t.payments, order_decisions(authorized)), action_outcomes(authorized)
