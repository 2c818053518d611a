"""Operators over the raw price series: filters, dedup, rolling statistics.

Scale notes
-----------
* Dedup is a grouped ``min``/``max`` of a struct, so Spark combines rows on
  the map side before the shuffle.  A hot asset, or a key re-appended many
  times, therefore never sends its raw rows to one task.
* The rolling window runs on the deduplicated rows, partitioned by asset.  A
  partition then holds at most one row per (asset, date) key, that is one
  row per day of the asset's history, whatever the raw volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import MICROS_PER_DAY
from pricelake.functions.prices import finite_or_null
from pricelake.schemas import FACT_COLUMNS, RAW_COLUMNS

FACT_CUTOFF = "2025-09-01"
WINDOW_ROWS = 28
KEY = ["asset", "date"]
# Order that decides which row of a key was loaded first: load time, then
# price, then source; nulls first in each and NaN above +Infinity.
LOAD_ORDER = ["ingest_seq", "usd", "source"]


def timestamp_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a date means its midnight."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def project_prices(raw: DataFrame) -> DataFrame:
    """Only the key and price columns: asset, date, usd."""
    return raw.select("asset", "date", "usd")


def filter_since(raw: DataFrame, cutoff=FACT_CUTOFF, column: str = "date") -> DataFrame:
    """Rows dated on or after the cutoff; null dates never pass.

    The comparison is against a constant, so it is pushed into the Parquet scan.
    """
    return raw.where(F.col(column) >= timestamp_ntz(cutoff))


def filter_asset(raw: DataFrame, asset: str) -> DataFrame:
    """One asset's rows by exact id; case and white space count."""
    return raw.where(F.col("asset") == F.lit(asset))


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Rows whose asset and date are both known."""
    return raw.where(F.col("asset").isNotNull() & F.col("date").isNotNull())


def distinct_assets(raw: DataFrame) -> DataFrame:
    """Distinct non-null asset texts, exactly as stored."""
    return raw.where(F.col("asset").isNotNull()).select("asset").distinct()


def dedup_daily(raw: DataFrame, keep: str = "first", order=LOAD_ORDER) -> DataFrame:
    """One row per exact (asset, date): the first or last loaded.

    Rows are ranked by ``order`` ascending with nulls first.  ``keep="first"``
    keeps the smallest, ``keep="last"`` the largest, so a row with a null
    ``ingest_seq`` only survives a "last" dedup when every row of its key
    lacks one.  Rows with a null asset or date are dropped.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min if keep == "first" else F.max
    rest = [c for c in RAW_COLUMNS if c not in KEY and c not in order]
    best = pick(F.struct(*order, *rest)).alias("row")
    kept = drop_null_keys(raw).groupBy(*KEY).agg(best)
    return kept.select(*[F.col(f"row.{c}") if c not in KEY else F.col(c) for c in RAW_COLUMNS])


def exact_dedup(raw: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column (null = null, NaN = NaN)."""
    return raw.dropDuplicates(RAW_COLUMNS)


def series_window(window_rows: int = WINDOW_ROWS):
    """Each row and the ``window_rows - 1`` rows before it of the same asset."""
    return (Window.partitionBy("asset").orderBy("date")
            .rowsBetween(-(window_rows - 1), Window.currentRow))


def with_rolling_stats(kept: DataFrame, window_rows: int = WINDOW_ROWS, *more: Column | str) -> DataFrame:
    """Add mean_4week, max_4week and min_4week over the trailing row frame, and any columns of ``more``.

    Null, NaN and infinite prices keep their slot in the frame but never enter
    a statistic; a frame without a finite price gives null.  The three
    aggregates share one window operator and one sort.
    """
    w = series_window(window_rows)
    fin = finite_or_null("usd")
    return kept.select(
        "usd",
        F.avg(fin).over(w).alias("mean_4week"),
        F.max(fin).over(w).alias("max_4week"),
        F.min(fin).over(w).alias("min_4week"),
        "asset", "date", *more)


def fact_rows(raw: DataFrame, cutoff=FACT_CUTOFF, window_rows: int = WINDOW_ROWS,
              keep: str = "first") -> DataFrame:
    """The fact table's rows: cutoff, one row per (asset, date), rolling stats.

    The cutoff applies before the window, so the first rows after it have
    partial frames even when older data exists.
    """
    kept = dedup_daily(filter_since(raw, cutoff), keep=keep)
    return with_rolling_stats(kept, window_rows).select(*FACT_COLUMNS)


def kept_rows(raw: DataFrame, cutoff=FACT_CUTOFF, keep: str = "first") -> DataFrame:
    """The rows a fact build keeps: after the cutoff, one per (asset, date)."""
    return dedup_daily(filter_since(raw, cutoff), keep=keep)


def rolling_stat(kept: DataFrame, stat: str, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """One rolling statistic on its own: ``max``, ``mean`` or ``min``."""
    fns = {"max": F.max, "mean": F.avg, "min": F.min}
    col = fns[stat](finite_or_null("usd")).over(series_window(window_rows))
    return kept.select(col.alias(f"{stat}_4week"), "asset", "date")


def metrics_join(min_df: DataFrame, mean_df: DataFrame, max_df: DataFrame,
                 prices: DataFrame) -> DataFrame:
    """Combine separately computed statistics and prices on exact (asset, date).

    Inner joins keep only keys present in all four inputs.  ``fact_rows``
    computes the same rows from one window without any join.
    """
    joined = (min_df.join(mean_df, KEY, "inner")
              .join(max_df, KEY, "inner")
              .join(prices.select("usd", *KEY), KEY, "inner"))
    return joined.select(*FACT_COLUMNS)


def calendar_fact_rows(kept: DataFrame, days: int = 28) -> DataFrame:
    """Statistics over the kept rows dated within the trailing ``days`` days.

    The frame is a range frame on the date, so missing days shrink it.  The
    ordering key is microseconds since the epoch of the zone-less date, computed
    without consulting the session time zone.
    """
    d = F.col("date")
    seconds = F.unix_date(F.to_date(d)).cast("long") * 86_400 + F.hour(d) * 3600 + F.minute(d) * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), d) * 1_000_000).cast("long")
    w = (Window.partitionBy("asset").orderBy("_micros")
         .rangeBetween(-(days - 1) * MICROS_PER_DAY, Window.currentRow))
    fin = finite_or_null("usd")
    return (kept.withColumn("_micros", micros)
            .select("usd",
                    F.avg(fin).over(w).alias("mean_4week"),
                    F.max(fin).over(w).alias("max_4week"),
                    F.min(fin).over(w).alias("min_4week"),
                    "asset", "date"))


def sort_series(kept: DataFrame) -> DataFrame:
    """Each asset's rows in date order with their 1-based position."""
    pos = F.row_number().over(Window.partitionBy("asset").orderBy("date"))
    return kept.select("asset", pos.cast("int").alias("pos"), "date", "usd")


def preview_head(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order over all five columns.

    Spark plans ordered ``limit`` as a per-partition top-n followed by a merge,
    so the table is never sorted as a whole.
    """
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in
                         ["asset", "date", "ingest_seq", "usd", "source"]]).limit(n)


def union_prices(*frames: DataFrame) -> DataFrame:
    """Stack raw-shaped frames by column name, keeping every row."""
    out = frames[0].select(*RAW_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*RAW_COLUMNS))
    return out
