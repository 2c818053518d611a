"""Price models: a next-day forecast and an outlier detector.

Both learn from deduplicated daily series, so their windows hold at most one
row per asset and day, and both are plain window and grouped aggregates that
Spark runs without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import finite_or_null, is_finite
from pricelake.operators.series import WINDOW_ROWS, dedup_daily, drop_null_keys
from pricelake.schemas import RAW_COLUMNS


# Held-out forecasts that a trend line must have made for an asset, and the share of the
# last price's error that it must have stayed under, before it is used.
TRUST_AFTER = 10
TRUST_MARGIN = 0.95


def rolling_fits(fact: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Per fact row, the least-squares line through its frame's finite prices.

    Columns: asset, date, usd, mean_4week, slope, intercept, n_obs,
    last_price (latest finite price in the frame) and t (the row's day
    number).  The window is the fact build's trailing row frame, so a
    partition holds one row per day of an asset.  ``trusted`` tells whether,
    over at least ``TRUST_AFTER`` rows of the asset so far, lines came clearly
    closer to the next price than repeating the last price did.
    """
    w = Window.partitionBy("asset").orderBy("date").rowsBetween(-(window_rows - 1), 0)
    day = F.unix_date(F.to_date("date")).cast("double")
    y = finite_or_null("usd")
    fits = fact.select(
        "asset", "date", "usd", "mean_4week", y.alias("price"),
        F.regr_slope(y, day).over(w).alias("slope"),
        F.regr_intercept(y, day).over(w).alias("intercept"),
        F.regr_count(y, day).over(w).alias("n_obs"),
        F.last(y, ignorenulls=True).over(w).alias("last_price"),
        day.alias("t"))
    series = Window.partitionBy("asset").orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    before = {c: F.lag(c).over(series) for c in ("slope", "intercept", "n_obs", "last_price")}

    def error(forecast: Column) -> Column:
        # relative and at most 1, so that one slipped price can't settle the matter
        off = F.abs(forecast - F.col("price"))
        return F.when(off.isNotNull(), F.least(F.coalesce(F.try_divide(off, F.abs("price")), F.lit(1.0)), F.lit(1.0)))

    errors = fits.withColumns({
        "line_error": error(_line_at(before.get, F.col("t"))), "last_error": error(before["last_price"])})
    better = F.sum("line_error").over(so_far) < F.lit(TRUST_MARGIN) * F.sum("last_error").over(so_far)
    trusted = F.coalesce(better & (F.count("line_error").over(so_far) >= TRUST_AFTER), F.lit(False))
    return errors.withColumn("trusted", trusted).drop("price", "line_error", "last_error")


def _line_at(fit, t) -> Column:
    """The line's value at day ``t``, clipped at 0; the last price with one point."""
    line = fit("intercept") + fit("slope") * t
    return F.when(fit("n_obs") >= 2, F.greatest(line, F.lit(0.0))).otherwise(fit("last_price"))


def _forecast_at(fit, t) -> Column:
    """The line's value at day ``t`` where lines have proved themselves, else the last price."""
    return F.when(fit("trusted"), _line_at(fit, t)).otherwise(fit("last_price"))


def price_forecast(fact: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Forecast each asset's next-day price from its latest fact rows.

    The model is a least-squares line through the finite prices of the last
    ``window_rows`` fact rows, against the day number, so gaps in the series
    stretch the time axis instead of compressing it.  Where such lines were
    no better than repeating the last price over the asset's earlier rows, the
    forecast is its last price.  Negative forecasts are clipped to 0.

    Columns: asset, last_date, forecast_date, last_usd, forecast_usd,
    trend_per_day, n_obs, mean_4week.
    """
    fitted = rolling_fits(fact, window_rows)
    latest = fitted.groupBy("asset").agg(F.max(F.struct(
        "date", "usd", "mean_4week", "slope", "intercept", "n_obs", "last_price", "t", "trusted")).alias("r"))

    def r(c: str):
        return F.col(f"r.{c}")

    return latest.select(
        "asset",
        r("date").alias("last_date"),
        F.date_add(F.to_date(r("date")), 1).alias("forecast_date"),
        r("usd").alias("last_usd"),
        _forecast_at(r, r("t") + 1).alias("forecast_usd"),
        F.coalesce(r("slope"), F.lit(0.0)).alias("trend_per_day"),
        r("n_obs").cast("long").alias("n_obs"),
        r("mean_4week").alias("mean_4week"))


def forecast_backtest(fact: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Held-out accuracy of the forecast, per asset.

    Every fact row forecasts the asset's next fact row from its own frame
    only; the next row's finite price is the held-out truth.  The naive
    forecast repeats the frame's latest finite price.  Columns: asset,
    n_forecasts, mae_model, mae_naive, skill = 1 - mae_model / mae_naive
    (positive when the model beats the naive forecast; null when the naive
    error is 0).
    """
    fitted = rolling_fits(fact, window_rows)
    nxt = Window.partitionBy("asset").orderBy("date")
    scored = fitted.select(
        "asset", "slope", "intercept", "n_obs", "last_price", "trusted",
        F.lead(finite_or_null("usd")).over(nxt).alias("actual"),
        F.lead(F.unix_date(F.to_date("date")).cast("double")).over(nxt).alias("t_next"))

    def c(name: str):
        return F.col(name)

    usable = scored.where(c("actual").isNotNull() & c("last_price").isNotNull())
    per = usable.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(F.abs(_forecast_at(c, c("t_next")) - c("actual"))).alias("mae_model"),
        F.avg(F.abs(c("last_price") - c("actual"))).alias("mae_naive"))
    skill = F.when(F.col("mae_naive") > 0, 1 - F.col("mae_model") / F.col("mae_naive"))
    return per.withColumn("skill", skill)


def trend_rule_backtest(fact: DataFrame) -> DataFrame:
    """Whether holding an asset only above its four-week mean beat holding it throughout.

    Works on the fact rows with a finite price above 0, in date order. A step
    leads from one row to the asset's next; the rule holds the asset during a
    step when the earlier price stands above its mean (by more than a billionth,
    so that equal numbers don't count), else cash. There are no fees.
    Columns: asset, n_steps, n_held, hold_growth, rule_growth (1 if never held).
    """
    usd = F.col("usd")
    series = Window.partitionBy("asset").orderBy("date")
    steps = (fact.where(is_finite("usd") & (usd > 0))
             .select("asset", "date", "usd", F.lead("usd").over(series).alias("later"),
                     F.coalesce(usd > F.lit(1.000000001) * F.col("mean_4week"), F.lit(False)).alias("held"))
             .where(F.col("later").isNotNull()))
    return steps.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count(F.when(F.col("held"), 1)).alias("n_held"),
        (F.max_by("later", "date") / F.min_by("usd", "date")).alias("hold_growth"),
        F.product(F.when(F.col("held"), F.col("later") / usd).otherwise(F.lit(1.0))).alias("rule_growth"))


def _median(sorted_values):
    """Exact median of a sorted array of doubles; null for an empty array."""
    n = F.size(sorted_values)
    lower = F.try_element_at(sorted_values, F.floor((n + 1) / 2).cast("int"))
    upper = F.try_element_at(sorted_values, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lower + upper) / 2)


def price_outliers(raw: DataFrame, half_window: int = 7, z_limit: float = 8.0,
                   min_ratio: float = 1.5) -> DataFrame:
    """Flag stored prices that look like unit slips or bad quotes.

    Normal behaviour of an asset is learnt in two parts:

    * a local level: the exact median log10 price of the kept daily rows
      within ``half_window`` rows on either side of each day, from a sorted
      window array of at most ``2 * half_window + 1`` values;
    * a scale: the median absolute distance of the asset's prices from that
      level.

    Each raw row is compared with its day's level.  A distance near a
    non-zero multiple of 3 decades is a ``unit_slip`` (a thousandfold error);
    any other distance above ``z_limit`` scales and ``min_ratio`` is a
    ``bad_quote``; zero, negative, missing and non-finite prices are flagged
    as such.  Only flagged rows are returned, with the level as ``ref_usd``
    and the log10 distance as ``deviation``.
    """
    log_price = F.when(is_finite("usd") & (F.col("usd") > 0), F.log10("usd"))
    daily = dedup_daily(raw).select("asset", "date", log_price.alias("lp"))
    w = (Window.partitionBy("asset").orderBy("date")
         .rowsBetween(-half_window, half_window))
    level = daily.withColumn("level", _median(F.sort_array(F.collect_list("lp").over(w))))
    # The scale is one value per asset; an unbounded window over the same
    # partitioning computes it once per asset without a join.
    whole = Window.partitionBy("asset")
    distance = F.abs(F.col("lp") - F.col("level"))
    ref = level.select(
        "asset", "date", "level",
        F.greatest(F.percentile_approx(distance, 0.5, 1000).over(whole), F.lit(0.01)).alias("scale"))
    rows = drop_null_keys(raw).join(ref, ["asset", "date"], "left")
    dev = F.log10("usd") - F.col("level")
    decades = F.round(dev / 3)
    usd = F.col("usd")
    flag = (F.when(usd.isNull(), "missing_price")
            .when(~is_finite(usd), "non_finite_price")
            .when(usd <= 0, "non_positive_price")
            .when(F.col("level").isNull(), F.lit(None))
            .when((decades != 0) & (F.abs(dev - decades * 3) < 0.5), "unit_slip")
            .when((F.abs(dev) / F.col("scale") > z_limit)
                  & (F.abs(dev) > F.log10(F.lit(min_ratio))), "bad_quote"))
    safe_dev = F.when(is_finite(usd) & (usd > 0), dev)
    flagged = rows.select(*RAW_COLUMNS, F.pow(F.lit(10.0), "level").alias("ref_usd"),
                          safe_dev.alias("deviation"), flag.alias("flag"))
    return flagged.where(F.col("flag").isNotNull())
