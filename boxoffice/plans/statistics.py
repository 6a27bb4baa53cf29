"""Sales statistics of any period from small daily summaries.

Each day keeps two sketches: one of its distinct buyers and one of the prices
paid.  Sketches of many days merge into one of the same size, so that a
month, a quarter or a year is answered without reading any sale again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.snapshot import Tables

#: 2^14 buckets put the number of buyers within 2% nearly always; ranks of prices are within 1%.
BUYER_BUCKETS = 14
PRICE_ITEMS = 800

PERIODS = ("month", "quarter", "year")


def daily_summaries(t: Tables) -> DataFrame:
    """One row per day with purchases: sketches of its buyers and, unless no line was sold, of its lines' prices."""
    day = F.col("created_at").cast("date").alias("day")
    buyers = t.purchases.groupBy(day).agg(F.hll_sketch_agg("buyer_user_id", BUYER_BUCKETS).alias("buyers"))
    prices = (
        t.purchase_lines.select("order_id", "unit_price_cents")
        .join(t.purchases.select("order_id", day), "order_id")
        .filter(F.col("unit_price_cents").isNotNull())
        .groupBy("day")
        .agg(F.kll_sketch_agg_bigint("unit_price_cents", PRICE_ITEMS).alias("prices"))
    )
    return buyers.join(prices, "day", "left")


def period_statistics(summaries: DataFrame) -> DataFrame:
    """Buyers and price quantiles of every month, quarter and year that has a summary."""
    starts = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("day", p).alias("starts_on")) for p in PERIODS])
    merged = (
        summaries.select(F.explode(starts).alias("period"), "buyers", "prices")
        .groupBy("period.period_type", "period.starts_on")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
            F.count("prices").alias("priced_days"),
            F.kll_merge_agg_bigint("prices", PRICE_ITEMS).alias("prices"),
        )
    )

    def price(share: float) -> F.Column:
        return F.when(F.col("priced_days") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(share)).cast("double"))

    return merged.select(
        "period_type", "starts_on", "approx_buyers", price(0.5).alias("median_price_cents"), price(0.9).alias("p90_price_cents")
    )
