"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and a folder holding ``raw_prices.parquet``,
``fetch_responses.parquet``, ``history_rows.parquet``, ``symbol_map.parquet``
and ``watchlist.parquet``, runs one piece of the price workflow over the
whole tables and returns its result as a DataFrame.  Jobs that write (the
fact build, appends, compactions) do so under a fresh folder inside the
session's checkpoint root and return what they read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.dates import (
    day_to_timestamp_ntz,
    format_request_date as _format_request_date,
    parse_run_date as _parse_run_date,
)
from pricelake.functions.prices import round_price as _round_price
from pricelake.operators import backfill, dashboard, history, market, models, quality, responses, series, sketches
from pricelake.plans import fact_build, ingest, merge, replay
from pricelake.schemas import FACT_COLUMNS
from pricelake.session import work_dir
from pricelake.sinks import fact_table, raw_table
from pricelake.sources import quotes, tables, watchlist

# The asset that holds the largest share of the raw table; skew checks and
# the single-asset selection look at it.
HOT_ASSET = "quixa"
# Last day the stored tables cover; backfills and spot prices run up to it.
LAST_DAY = "2026-06-30"
# Run days before this day may not take the undated fallback price.
FALLBACK_SINCE = "2026-06-01"
# Load time (epoch microseconds of 2026-05-01) splitting the raw table into a
# first load and later arrivals for the incremental merge.
MERGE_SPLIT = 1777593600000000
REPLAY_START = "2025-10-20"
REPLAY_END = "2026-05-31"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw_prices(spark, tables.table_path(folder, "raw_prices"))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_fetch_responses(spark, tables.table_path(folder, "fetch_responses"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_history_rows(spark, tables.table_path(folder, "history_rows"))


def _symbols(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_symbol_map(spark, tables.table_path(folder, "symbol_map"))


def _watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_watchlist(spark, tables.table_path(folder, "watchlist"))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return series.fact_rows(_raw(spark, folder))


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- scans


def raw_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw price table read with its declared schema, unchanged."""
    return _raw(spark, folder)


def watchlist_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per watchlist element: list_name, pos, asset."""
    return watchlist.watchlist_elements(_watchlist(spark, folder))


# ---------------------------------------------------------------- columns


def json_nested_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price at market_data.current_price.usd of each primary response."""
    return responses.json_nested_price(_responses(spark, folder))


def json_first_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Price of the first quote of each fallback response."""
    return responses.json_first_quote(_responses(spark, folder))


def parse_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct run-day text with the date it names, or null."""
    texts = _responses(spark, folder).select("logical_date").distinct()
    return texts.select("logical_date", _parse_run_date("logical_date").alias("run_date"))


def format_request_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct run-day text with its day-first request date."""
    texts = _responses(spark, folder).select("logical_date").distinct()
    day = _format_request_date(_parse_run_date("logical_date"))
    return texts.select("logical_date", day.alias("request_date"))


def utc_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct snapshot text with its UTC calendar day."""
    return history.snapshot_days(_history(spark, folder))


def cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct snapshot text with the zone-less midnight of its UTC day."""
    days = history.snapshot_days(_history(spark, folder))
    return days.select("snapped_at", day_to_timestamp_ntz("day").alias("date"))


def cast_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each response's raw price text converted to a double."""
    return responses.cast_prices(_responses(spark, folder))


def round_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored price with its two-decimal display value."""
    prices = _raw(spark, folder).where(F.col("usd").isNotNull()).select("usd").distinct()
    return prices.select("usd", _round_price("usd").alias("usd_2dp"))


def build_request_url(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and fallback addresses for every pending backfill request."""
    return backfill.request_urls(backfill_requests(spark, folder), _symbols(spark, folder),
                                 quotes.PRIMARY_URL, quotes.FALLBACK_URL)


def rename_positional(spark: SparkSession, folder: str) -> DataFrame:
    """History lines with the data columns renamed by position."""
    return history.rename_positional(_history(spark, folder))


def tag_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Each history file name with the asset it belongs to."""
    return history.file_assets(_history(spark, folder))


def stamp_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each response with its run day as the raw table's date."""
    return responses.stamp_run_date(_responses(spark, folder))


# ---------------------------------------------------------------- series


def filter_since(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows dated on or after the fact cutoff."""
    return series.filter_since(_raw(spark, folder))


def filter_asset(spark: SparkSession, folder: str, asset: str = HOT_ASSET) -> DataFrame:
    """One asset's raw rows by exact id."""
    return series.filter_asset(_raw(spark, folder), asset)


def project_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Only asset, date and usd of every raw row."""
    return series.project_prices(_raw(spark, folder))


def distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Assets present in the raw table."""
    return series.distinct_assets(_raw(spark, folder))


def dedup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per asset and date, the first loaded."""
    return series.dedup_daily(_raw(spark, folder), keep="first")


def dedup_daily_last(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per asset and date, the last loaded."""
    return series.dedup_daily(_raw(spark, folder), keep="last")


def raw_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw table without exact repeats; returns the compacted table."""
    out = work_dir(spark, "raw_compacted")
    raw_table.append_raw_path(series.exact_dedup(_raw(spark, folder)), out)
    return tables.read_raw_prices(spark, out)


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-row highest finite price per kept row."""
    return series.rolling_stat(series.kept_rows(_raw(spark, folder)), "max")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-row mean of finite prices per kept row."""
    return series.rolling_stat(series.kept_rows(_raw(spark, folder)), "mean")


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-row lowest finite price per kept row."""
    return series.rolling_stat(series.kept_rows(_raw(spark, folder)), "min")


def metrics_join(spark: SparkSession, folder: str) -> DataFrame:
    """The three statistics and the price combined by joins on (asset, date)."""
    kept = series.kept_rows(_raw(spark, folder))
    return series.metrics_join(series.rolling_stat(kept, "min"), series.rolling_stat(kept, "mean"),
                               series.rolling_stat(kept, "max"), kept)


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's kept rows with their position in date order."""
    return series.sort_series(series.kept_rows(_raw(spark, folder)))


def preview_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw rows in a repeatable order."""
    return series.preview_head(_raw(spark, folder))


def rolling_stats_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with statistics over the trailing 28 calendar days."""
    return series.calendar_fact_rows(series.kept_rows(_raw(spark, folder))).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- fact table


def fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the fact table; returns it as published."""
    root = work_dir(spark, "fact_prices")
    return fact_build.build_fact_table(spark, _raw(spark, folder), _view_name("fact_prices"), root)


def fact_prices_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Fact build keeping the latest loaded row of each asset and day."""
    root = work_dir(spark, "fact_prices_latest")
    return fact_build.build_fact_table(spark, _raw(spark, folder), _view_name("fact_prices_latest"),
                                       root, keep="last")


def fact_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact rows twice over the same table; the second replaces the first."""
    root = work_dir(spark, "fact_overwrite")
    name = _view_name("fact_overwrite")
    rows = _fact(spark, folder)
    fact_table.publish(spark, rows, name, root)
    fact_table.publish(spark, rows, name, root)
    return fact_table.read_fact(spark, name)


def fact_version_history(spark: SparkSession, folder: str, split: int = MERGE_SPLIT) -> DataFrame:
    """Build the fact table from the first load, rebuild it from the whole table,
    and list both published versions with their sizes and which is current."""
    raw = _raw(spark, folder)
    seq = F.col("ingest_seq")
    root = work_dir(spark, "fact_versions")
    name = _view_name("fact_versions")
    fact_build.build_fact_table(spark, raw.where(seq.isNull() | (seq <= split)), name, root)
    fact_build.build_fact_table(spark, raw, name, root)
    return fact_table.list_versions(spark, name, root)


def fact_incremental_merge(spark: SparkSession, folder: str, split: int = MERGE_SPLIT) -> DataFrame:
    """Build from the first load, then merge the later rows into it."""
    raw = _raw(spark, folder)
    seq = F.col("ingest_seq")
    first_load = raw.where(seq.isNull() | (seq <= split))
    later = raw.where(seq > split)
    name = _view_name("fact_merge")
    fact_build.build_fact_table(spark, first_load, name, work_dir(spark, "fact_merge"))
    return merge.merge_rows(spark, name, later)


def asof_fact_replay(spark: SparkSession, folder: str, start: str = REPLAY_START,
                     end: str = REPLAY_END) -> DataFrame:
    """For each run day, each asset's fact row as it looked back then."""
    return replay.asof_fact_replay(_raw(spark, folder), start, end)


def raw_fact_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset check that the fact build kept exactly one row per raw key."""
    return quality.require_reconciled(quality.raw_fact_reconcile(_raw(spark, folder), fact_prices(spark, folder)))


def scheduled_fact_build(spark: SparkSession, folder: str, name: str | None = None, root: str | None = None,
                         cutoffs: tuple[str, ...] = ("2023-01-01", series.FACT_CUTOFF)) -> DataFrame:
    """Run the fact build once for each cutoff into one named table, each run replacing the one before."""
    name, root = name or _view_name("fact_scheduled"), root or work_dir(spark, "fact_scheduled")
    for cutoff in cutoffs:
        fact_build.build_fact_table(spark, _raw(spark, folder), name, root, cutoff=cutoff)
    return fact_table.read_fact(spark, name)


def fact_restatements(spark: SparkSession, folder: str, split: int = MERGE_SPLIT) -> DataFrame:
    """Fact rows whose four-week figures changed through rows loaded after ``split``."""
    raw = _raw(spark, folder)
    first_load = raw.where(F.col("ingest_seq").isNull() | (F.col("ingest_seq") <= split))
    return quality.fact_restatements(series.fact_rows(first_load), series.fact_rows(raw))


def fallback_ticker_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each asset's fallback prices compare with its primary prices."""
    return quality.fallback_ticker_audit(_raw(spark, folder), _symbols(spark, folder))


def trend_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of holding each asset only above its four-week mean, beside holding it throughout."""
    return models.trend_rule_backtest(_fact(spark, folder))


def atomic_run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the prices of scheduled runs whose requests all got one."""
    out = work_dir(spark, "run_ingest")
    requests = spark.read.parquet(tables.table_path(folder, "run_requests"))
    return ingest.ingest_complete_runs(requests, _responses(spark, folder), f"{out}/raw", f"{out}/kept-back").appended


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's most recent fact row."""
    return dashboard.latest_snapshot(_fact(spark, folder))


def daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each fact price from the asset's previous fact row."""
    return dashboard.daily_change(_fact(spark, folder))


def four_week_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-days at the high or low of their four-week frame."""
    return dashboard.four_week_extremes(_fact(spark, folder))


def range_position(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each fact price within its four-week range."""
    return dashboard.range_position(_fact(spark, folder))


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day price forecast per asset from its fact series."""
    return models.price_forecast(_fact(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out one-step accuracy of the price forecast against a naive forecast."""
    return models.forecast_backtest(_fact(spark, folder))


def price_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows flagged as unit slips, bad quotes or unusable prices."""
    return models.price_outliers(_raw(spark, folder))


# ---------------------------------------------------------------- ingest


def source_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's price: primary, else fallback, else none."""
    return responses.source_failover(responses.decide_requests(_responses(spark, folder)))


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the landed responses and append them; returns the appended rows."""
    out = work_dir(spark, "daily_ingest")
    result = ingest.ingest_responses(_responses(spark, folder), f"{out}/raw", f"{out}/rejects")
    return result.appended


def daily_ingest_no_stale_fallback(spark: SparkSession, folder: str,
                                   fallback_since: str = FALLBACK_SINCE) -> DataFrame:
    """Daily ingest refusing fallback prices for run days before ``fallback_since``."""
    out = work_dir(spark, "daily_ingest_no_stale")
    result = ingest.ingest_responses(_responses(spark, folder), f"{out}/raw", f"{out}/rejects",
                                     fallback_since=fallback_since)
    return result.appended


def unresolved_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of the daily ingest, with reasons, as written to the rejects table."""
    out = work_dir(spark, "daily_ingest_rejects")
    result = ingest.ingest_responses(_responses(spark, folder), f"{out}/raw", f"{out}/rejects")
    return result.rejects


def failover_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day, how requests were resolved."""
    return responses.failover_rate(responses.decide_requests(_responses(spark, folder)))


def response_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses counted by source and status."""
    return responses.response_status_audit(_responses(spark, folder))


def spot_price(spark: SparkSession, folder: str, as_of: str = LAST_DAY) -> DataFrame:
    """Each asset's primary price for one day, to two decimals."""
    return responses.spot_prices(_responses(spark, folder), as_of)


def symbol_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed asset with its fallback ticker, or null."""
    return quality.symbol_lookup(watchlist.listed_assets(_watchlist(spark, folder)),
                                 _symbols(spark, folder))


def watchlist_symbol_check(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist entries whose ticker is missing or suspicious."""
    return quality.watchlist_symbol_check(watchlist.listed_assets(_watchlist(spark, folder)),
                                          _symbols(spark, folder))


def backfill_requests(spark: SparkSession, folder: str, start: str = backfill.BACKFILL_START,
                      end: str = LAST_DAY) -> DataFrame:
    """Listed assets on days since the start that the raw table lacks."""
    assets = watchlist.listed_assets(_watchlist(spark, folder))
    return backfill.backfill_requests(assets, _raw(spark, folder), start, end)


# ---------------------------------------------------------------- history


def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a freshly recreated raw table from history lines; returns the table."""
    name = _view_name("raw_history")
    raw_table.recreate_raw_table(spark, name, work_dir(spark, "history_load"))
    assets = watchlist.listed_assets(_watchlist(spark, folder))
    raw_table.append_raw(history.history_raw_rows(_history(spark, folder), assets), name)
    return raw_table.read_raw_table(spark, name)


def history_redownload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots where a re-downloaded history file differs from the original."""
    return history.redownload_diff(_history(spark, folder))


def history_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per history file: asset, line counts, day range and missing values."""
    return history.history_file_audit(_history(spark, folder))


# ---------------------------------------------------------------- raw table


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw rows twice to a freshly recreated table; returns the table."""
    name = _view_name("raw_append")
    raw_table.recreate_raw_table(spark, name, work_dir(spark, "raw_append"))
    rows = _raw(spark, folder)
    raw_table.append_raw(rows, name)
    raw_table.append_raw(rows, name)
    return raw_table.read_raw_table(spark, name)


def union_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw rows stacked with newly ingested and history rows."""
    assets = watchlist.listed_assets(_watchlist(spark, folder))
    return series.union_prices(
        _raw(spark, folder),
        ingest.ingested_rows(_responses(spark, folder)),
        history.history_raw_rows(_history(spark, folder), assets))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled day: ingest, append, then rebuild and publish the fact table."""
    out = work_dir(spark, "daily_run")
    appended = f"{out}/raw_appended"
    ingest.ingest_responses(_responses(spark, folder), appended, f"{out}/rejects")
    grown = tables.read_raw_prices(spark, [tables.table_path(folder, "raw_prices"), appended])
    return fact_build.build_fact_table(spark, grown, _view_name("fact_daily_run"), f"{out}/fact")


def price_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw rows into quarantined and validated tables; returns the quarantine."""
    return quality.write_quarantine(_raw(spark, folder), work_dir(spark, "price_quarantine"))[0]


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-days held more than once and how far their prices disagree."""
    return quality.duplicate_report(_raw(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days inside each asset's series."""
    return quality.series_gaps(_raw(spark, folder))


def coverage_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """How completely each asset's daily series is filled."""
    return quality.coverage_by_asset(_raw(spark, folder))


def stale_fallback_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback prices stored under a date well before their fetch."""
    return quality.stale_fallback_rows(_raw(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and assets per day and source."""
    return quality.source_mix(_raw(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per asset."""
    return sketches.approx_price_quantiles(_raw(spark, folder))


def approx_distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct assets priced per day."""
    return sketches.approx_distinct_assets(_raw(spark, folder))


def approx_rows_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Assets holding at least 1% of the raw rows, with their row counts."""
    return sketches.heavy_assets(_raw(spark, folder))


# ---------------------------------------------------------------- market


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, highest, lowest and closing price of each asset per week and month."""
    return market.price_candles(_raw(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily index of all assets in the history files, weighted by market capitalisation."""
    return market.market_index(_history(spark, folder))


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How the daily growth of each two assets of a watchlist correlates."""
    return market.watchlist_correlations(_watchlist(spark, folder), _fact(spark, folder))
