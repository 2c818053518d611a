"""Approximate statistics with mergeable sketches.

Each sketch is built per partition and merged after the shuffle, so a hot
asset or day costs one small sketch per task instead of moving its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import is_finite

QUANTILES = [0.05, 0.5, 0.95]


def approx_price_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each asset's finite prices.

    ``percentile_approx`` with accuracy ``a`` keeps each answer's rank within
    ``n / a`` of the exact one.
    """
    rows = raw.where(F.col("asset").isNotNull() & F.coalesce(is_finite("usd"), F.lit(False)))
    q = F.percentile_approx("usd", QUANTILES, accuracy)
    per = rows.groupBy("asset").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
    return per.select("asset", "n_prices", F.col("q")[0].alias("p05"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def approx_distinct_assets(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per calendar day: exact rows and a HyperLogLog++ estimate of distinct assets."""
    rows = raw.where(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("asset", rsd).alias("approx_assets"))


def heavy_assets(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Assets holding at least ``share`` of the rows with a known asset.

    Counts are exact: a grouped count is combined on the map side, so its
    shuffle carries one row per asset and task.  The total comes from a
    scalar subquery rather than a join.
    """
    keyed = raw.where(F.col("asset").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("asset").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)
