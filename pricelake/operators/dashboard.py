"""Dashboard views over fact rows for buy and sell decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import is_finite


def latest_snapshot(fact: DataFrame) -> DataFrame:
    """Each asset's most recent fact row.

    A grouped ``max`` over a struct led by the date picks the row; it needs no
    window and is combined on the map side.
    """
    best = F.max(F.struct("date", "usd", "mean_4week", "max_4week", "min_4week")).alias("r")
    return fact.groupBy("asset").agg(best).select(
        "asset", "r.date", "r.usd", "r.mean_4week", "r.max_4week", "r.min_4week")


def daily_change(fact: DataFrame) -> DataFrame:
    """Change of each price from the asset's previous fact row, gaps not filled."""
    w = Window.partitionBy("asset").orderBy("date")
    prev = fact.select("asset", "date", "usd",
                       F.lag("date").over(w).alias("prev_date"),
                       F.lag("usd").over(w).alias("prev_usd"))
    both = is_finite("usd") & is_finite("prev_usd")
    change = F.when(both, F.col("usd") - F.col("prev_usd"))
    pct = F.when(both & (F.col("prev_usd") != 0), change / F.col("prev_usd"))
    return prev.select("asset", "date", "usd", "prev_date", "prev_usd",
                       change.alias("change"), pct.alias("pct_change"))


def four_week_extremes(fact: DataFrame) -> DataFrame:
    """Fact rows whose finite price is the high or the low of its frame."""
    fin = F.coalesce(is_finite("usd"), F.lit(False))
    kinds = F.array(
        F.when(fin & (F.col("usd") == F.col("max_4week")), F.lit("high")),
        F.when(fin & (F.col("usd") == F.col("min_4week")), F.lit("low")))
    out = fact.select("asset", "date", F.explode(kinds).alias("kind"), "usd")
    return out.where(F.col("kind").isNotNull())


def range_position(fact: DataFrame) -> DataFrame:
    """Where a price sits between its four-week low (0) and high (1)."""
    lo, hi, usd = F.col("min_4week"), F.col("max_4week"), F.col("usd")
    ok = F.coalesce(is_finite(usd), F.lit(False)) & lo.isNotNull() & hi.isNotNull() & (hi != lo)
    pos = F.when(ok, (usd - lo) / (hi - lo))
    return fact.select("asset", "date", "usd", pos.alias("position"))
