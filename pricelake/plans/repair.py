"""Put wrong rows of a raw table right: stale fallback prices, and dates whose day and month were exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.dates import day_to_timestamp_ntz
from pricelake.operators.history import HISTORY_CUTOFF, history_raw_rows, tag_asset, with_snapshot_day
from pricelake.operators.quality import stale_fallback_rows
from pricelake.operators.responses import PRIMARY, with_prices
from pricelake.operators.series import KEY
from pricelake.schemas import RAW_COLUMNS, RAW_PRICES
from pricelake.session import stage
from pricelake.sinks.monthly import PARTITION, MonthlyTable
from pricelake.sources import quotes

# A raw price table stored by month, so that a repair rewrites only the months it touches.
RAW_TABLE = MonthlyTable(tuple(RAW_COLUMNS), tuple(RAW_PRICES.fields))
# A day that could be a month, and so may have been read as one.
EXCHANGEABLE_DAYS = 12


def stale_days(raw: DataFrame) -> DataFrame:
    """The (asset, date) pairs of fallback prices that are stored under a date long before their fetch."""
    midnight = F.col("date") == F.to_date("date").cast("timestamp_ntz")
    return stale_fallback_rows(raw).where(F.col("asset").isNotNull() & midnight).select(*KEY).distinct()


def repair_stale_prices(spark: SparkSession, name: str, root: str, primary_caller, landing_path: str, ingest_seq: int) -> DataFrame:
    """Replace stale fallback prices of raw table ``name`` by the primary service's price for their date.

    The table is a RAW_TABLE stored under ``root``. The service is asked once
    for each stale pair, the paid fallback never. Where it has a usable price,
    one row with it, loaded at ``ingest_seq``, replaces the pair's stale rows;
    all other rows stay. Readers see the old table until the repaired months are
    complete. A repeated run asks only for what is still stale. Returns the table.
    """
    raw = RAW_TABLE.read(spark, name)
    requests = stale_days(raw).select("asset", F.to_date("date").alias("run_date"))
    answers = quotes.fetch_dated_quotes(requests, primary_caller, landing_path)
    found = with_prices(answers.withColumn("source", F.lit(PRIMARY))).where("usable").select(
        "usd", "asset", day_to_timestamp_ntz("run_date").alias("date"), "source", F.lit(ingest_seq).cast("bigint").alias("ingest_seq"))
    found = stage(found, "repaired-prices")
    months = [r.month for r in RAW_TABLE.with_month(found).select(PARTITION).distinct().collect()]  # as many as the calendar has
    if months:
        parts = RAW_TABLE.current_parts(spark, name)
        stored = RAW_TABLE.read_parts(spark, parts, F.col(PARTITION).isin(months))
        stale = stale_fallback_rows(stored).select(*RAW_COLUMNS).distinct().join(found.select(*KEY), KEY, "left_semi")
        same = [F.col(f"stored.{c}").eqNullSafe(F.col(f"stale.{c}")) for c in RAW_COLUMNS]
        kept = stored.alias("stored").join(stale.alias("stale"), same, "left_anti")
        RAW_TABLE.point_view(spark, name, RAW_TABLE.replace_months(kept.unionByName(found), root, parts, months))
    return RAW_TABLE.read(spark, name)


def exchange_day_and_month(date: str = "date") -> Column:
    """3 February becomes 2 March; only for days up to the 12th."""
    return F.make_date(F.year(date), F.dayofmonth(date), F.month(date)).cast("timestamp_ntz")


def restore_dates(old: DataFrame, lines: DataFrame, assets: DataFrame, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """An old raw table (usd, asset, date) with the dates of its history rows put right.

    An old history load read dates day first if an asset's first line allowed
    it, and so exchanged day and month of all lines dated up to a 12th. Nothing
    in the table marks these rows. But the history files tell how often each
    price should stand under each date. An asset whose table lacks any of these
    rows was damaged: as many rows as the files have move back to their true
    dates, and fetched rows with the same dates stay. Other assets don't change.
    """
    dated = with_snapshot_day(lines.withColumn("asset", tag_asset("file_name"))).where("asset is not null and day is not null")
    day_first = dated.groupBy("asset").agg(F.min("day").alias("first")).where(F.dayofmonth("first") <= EXCHANGEABLE_DAYS)
    loaded = (history_raw_rows(lines, assets, cutoff).select("usd", *KEY)
              .where((F.dayofmonth("date") <= EXCHANGEABLE_DAYS) & (F.dayofmonth("date") != F.month("date")))
              .join(day_first.select("asset"), "asset", "left_semi"))
    price = ["usd", *KEY]
    tallies = ("held", "listed", "exchanged")
    listed = loaded.select(*price, *(F.lit(int(t == "listed")).alias(t) for t in tallies))
    exchanged = loaded.select("usd", "asset", exchange_day_and_month().alias("date"), F.lit(0), F.lit(0), F.lit(1))
    held = old.select(*price, F.lit(1), F.lit(0), F.lit(0))
    counts = stage(listed.union(exchanged).union(held).groupBy(*price).agg(*(F.sum(t).alias(t) for t in tallies)), "dates")
    damaged = counts.where(F.col("held") < F.col("listed")).select("asset").distinct().withColumn("damaged", F.lit(1))
    right = F.col("held") + F.when(F.col("damaged") == 1, F.col("listed") - F.col("exchanged")).otherwise(0)
    return (counts.join(damaged, "asset", "left").withColumn("copies", right.cast("int")).where("copies > 0")
            .select(*price, F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select(*price))
