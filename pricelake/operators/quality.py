"""Data-quality reports over the raw table, the watchlist and the symbol map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import day_of_micros, day_to_timestamp_ntz
from pricelake.functions.prices import finite_or_null, is_finite
from pricelake.operators.series import FACT_CUTOFF, drop_null_keys, filter_since
from pricelake.schemas import RAW_COLUMNS
from pricelake.session import stage


def quarantine_reason():
    """First reason a raw row is unfit for the fact build, or null."""
    usd, d = F.col("usd"), F.col("date")
    return (F.when(F.col("asset").isNull() | d.isNull(), "null_key")
            .when(usd.isNull(), "null_price")
            .when(~is_finite(usd), "non_finite_price")
            .when(usd < 0, "negative_price")
            .when(d != F.to_date(d).cast("timestamp_ntz"), "time_of_day"))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows with a reason, clean rows); together they are the input."""
    tagged = raw.withColumn("reason", quarantine_reason())
    bad = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    return bad, clean


def write_quarantine(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write bad rows to ``<root>/quarantine`` and clean ones to ``<root>/validated``; returns both as stored."""
    spark, stored = raw.sparkSession, []
    for part, name in zip(split_quarantine(raw), ("quarantine", "validated"), strict=True):
        part.write.mode("errorifexists").parquet(f"{root}/{name}")
        stored.append(spark.read.schema(part.schema).parquet(f"{root}/{name}"))
    return stored[0], stored[1]


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Each (asset, date) held more than once, with how far its prices disagree."""
    fin = finite_or_null("usd")
    per_key = drop_null_keys(raw).groupBy("asset", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("usd").alias("n_prices"),
        F.min(fin).alias("min_usd"),
        F.max(fin).alias("max_usd"))
    return per_key.where(F.col("n_rows") > 1)


def asset_days(raw: DataFrame) -> DataFrame:
    """Distinct (asset, day) pairs of rows with known asset and date."""
    return drop_null_keys(raw).select("asset", F.to_date("date").alias("day")).distinct()


def series_gaps(raw: DataFrame) -> DataFrame:
    """Runs of missing days between an asset's first and last day.

    Works on distinct days, so a partition holds at most one row per day of
    an asset's history.
    """
    days = asset_days(raw)
    prev = F.lag("day").over(Window.partitionBy("asset").orderBy("day"))
    with_prev = days.withColumn("prev", prev)
    gaps = with_prev.where(F.datediff("day", "prev") > 1)
    return gaps.select(
        "asset",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("int").alias("missing_days"))


def coverage_by_asset(raw: DataFrame) -> DataFrame:
    """How completely each asset's days are filled between its first and last day."""
    keyed = drop_null_keys(raw).withColumn("day", F.to_date("date"))
    per = keyed.groupBy("asset").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_present"),
        F.count(F.lit(1)).alias("n_rows"))
    expected = (F.datediff("last_day", "first_day") + 1).cast("long")
    return per.select("asset", "first_day", "last_day", "days_present",
                      expected.alias("days_expected"),
                      (F.col("days_present") / expected).alias("coverage"),
                      "n_rows")


def stale_fallback_rows(raw: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Fallback rows stored under a date well before the day they were fetched."""
    lag = F.datediff(day_of_micros("ingest_seq"), F.to_date("date")).cast("int")
    rows = raw.where((F.col("source") == "fallback") & F.col("date").isNotNull()
                     & F.col("ingest_seq").isNotNull())
    return rows.withColumn("lag_days", lag).where(F.col("lag_days") >= min_lag_days)


def source_mix(raw: DataFrame) -> DataFrame:
    """Rows and distinct assets per calendar day and source."""
    return (raw.withColumn("day", F.to_date("date"))
            .groupBy("day", "source").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("asset").alias("n_assets")))


def raw_fact_reconcile(raw: DataFrame, fact: DataFrame, cutoff=FACT_CUTOFF) -> DataFrame:
    """Per asset: raw keys since the cutoff against fact keys, with an ok flag.

    Raw rows are reduced to distinct keys with their counts before the outer
    join, so repeated raw rows never reach the join's shuffle.
    """
    raw_keys = (filter_since(drop_null_keys(raw), cutoff)
                .groupBy("asset", "date").agg(F.count(F.lit(1)).alias("n")))
    fact_keys = fact.groupBy("asset", "date").agg(F.count(F.lit(1)).alias("f"))
    both = raw_keys.join(fact_keys, ["asset", "date"], "full_outer")
    per = both.groupBy("asset").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count("n").alias("raw_keys"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count(F.when(F.col("n").isNotNull() & F.col("f").isNull(), 1)).alias("missing_keys"),
        F.count(F.when(F.col("n").isNull() & F.col("f").isNotNull(), 1)).alias("extra_keys"))
    ok = ((F.col("missing_keys") == 0) & (F.col("extra_keys") == 0)
          & (F.col("fact_rows") == F.col("raw_keys")))
    return per.where(F.col("raw_keys") > 0).withColumn("ok", ok)


class ReconciliationError(RuntimeError):
    """The fact table does not hold exactly one row per raw key."""


def require_reconciled(report: DataFrame) -> DataFrame:
    """Materialise a reconciliation report and fail when any asset is not ok."""
    checked = stage(report, "reconcile")
    bad = checked.where(~F.col("ok")).select("asset").limit(5).collect()
    if bad:
        raise ReconciliationError(
            "fact table does not match the raw keys for assets: " + ", ".join(r.asset for r in bad))
    return checked


def symbol_lookup(assets: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each listed asset with its ticker as stored, or null when it has none."""
    return assets.select("asset").join(symbols.select("asset", "symbol"), "asset", "left")


def watchlist_symbol_check(assets: DataFrame, symbols: DataFrame) -> DataFrame:
    """Issues that would make a fallback call fail or hit the wrong ticker."""
    shared = (symbols.groupBy("symbol").agg(F.count(F.lit(1)).alias("holders"))
              .where(F.col("holders") > 1).select("symbol", F.lit(True).alias("shared")))
    looked = symbol_lookup(assets, symbols).join(shared, "symbol", "left")
    sym = F.col("symbol")
    issues = F.array(
        F.when(sym.isNull(), F.lit("no_symbol")),
        F.when(sym.rlike(r"^\s|\s$"), F.lit("untrimmed_symbol")),
        F.when(sym.rlike(r"\p{Ll}"), F.lit("lowercase_symbol")),
        F.when(F.coalesce(F.col("shared"), F.lit(False)), F.lit("shared_symbol")))
    exploded = looked.select("asset", "symbol", F.explode(issues).alias("issue"))
    return exploded.where(F.col("issue").isNotNull())


FOUR_WEEK_FIGURES = ["mean_4week", "max_4week", "min_4week"]


def fact_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact rows of an earlier build whose four-week figures differ in a later one.

    Numbers differ when they are more than a billionth of the larger magnitude
    apart; a null differs from a number only. Rows that only one build has are
    no restatements.
    """
    before = old.select("asset", "date", *[F.col(c).alias(f"old_{c}") for c in FOUR_WEEK_FIGURES])
    after = new.select("asset", "date", "usd", *[F.col(c).alias(f"new_{c}") for c in FOUR_WEEK_FIGURES])
    changed = F.lit(False)
    for c in FOUR_WEEK_FIGURES:
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        apart = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * F.lit(1e-9)
        changed = changed | F.coalesce(apart, a.isNull() != b.isNull())
    figures = [f"{age}_{c}" for c in FOUR_WEEK_FIGURES for age in ("old", "new")]
    return after.join(before, ["asset", "date"]).where(changed).select("asset", "date", "usd", *figures)


def fallback_ticker_audit(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Median ratio of each asset's fallback prices to its primary prices of the same day.

    A fallback quote has no date, so its price belongs to the UTC day of its
    load. Far from 1, the asset's ticker names another instrument. Of several
    primary rows of a day the first loaded counts, then the cheapest; identical
    rows count once. Columns: asset, symbol, n_compared, median_ratio.
    """
    rows = (raw.where(F.col("asset").isNotNull() & F.col("date").isNotNull() & F.col("ingest_seq").isNotNull()
                      & is_finite("usd") & (F.col("usd") > 0)).select(*RAW_COLUMNS).distinct())
    primary = (rows.where(F.col("source") == "primary").groupBy("asset", "date")
               .agg(F.min(F.struct("ingest_seq", "usd")).alias("first")))
    fallback = rows.where(F.col("source") == "fallback").select(
        "asset", F.col("usd").alias("quoted"), day_to_timestamp_ntz(day_of_micros("ingest_seq")).alias("date"))
    ratios = fallback.join(primary, ["asset", "date"]).groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_compared"), F.median(F.col("quoted") / F.col("first.usd")).alias("median_ratio"))
    return ratios.join(symbols, "asset", "left").select("asset", "symbol", "n_compared", "median_ratio")
