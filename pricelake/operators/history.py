"""History files: from CSV lines to raw-table rows.

The asset comes from the file name, the day from the snapshot instant in UTC,
and ``ingest_seq`` from the instant itself, so re-downloads of a file keep a
stable load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.dates import day_to_timestamp_ntz, snapshot_instant, utc_day

HISTORY_SUFFIX_PATTERN = r"(?s)^(.+)-usd-max\.csv\z"
# A second download of a history file, as browsers name it: "<asset>-usd-max (1).csv".
REDOWNLOAD_PATTERN = r"(?s)^(.+)-usd-max \((\d+)\)\.csv\z"
HISTORY_CUTOFF = "2023-01-01"
RAW_NAMES = ["date", "usd", "market_cap", "total_volume"]


def tag_asset(file_name: Column | str = "file_name") -> Column:
    """The asset id of a history file: the text before a final ``-usd-max.csv``.

    Names that do not end so, or have nothing before the suffix, give null.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    asset = F.regexp_extract(c, HISTORY_SUFFIX_PATTERN, 1)
    return F.when(asset != "", asset)


def rename_positional(lines: DataFrame, keep: int = 2, names=RAW_NAMES) -> DataFrame:
    """Rename the data columns after the first ``keep`` ones by position."""
    cols = lines.columns
    data = cols[keep:keep + len(names)]
    return lines.select(*cols[:keep], *[F.col(c).alias(n) for c, n in zip(data, names)])


def with_snapshot_day(lines: DataFrame) -> DataFrame:
    """Add the snapshot instant and its UTC calendar day."""
    inst = snapshot_instant("snapped_at")
    return lines.withColumn("_instant", inst).withColumn("day", utc_day("_instant"))


def history_raw_rows(lines: DataFrame, assets: DataFrame | None = None,
                     cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """Raw rows for history lines: listed assets, on or after the cutoff.

    ``assets`` holds the listed ids (column ``asset``); lines of other assets
    are left out through a semi-join, which Spark broadcasts only when the
    list's measured size is under its broadcast threshold.
    """
    tagged = with_snapshot_day(lines.withColumn("asset", tag_asset("file_name")))
    rows = tagged.where(F.col("asset").isNotNull() & F.col("_instant").isNotNull()
                        & (F.col("day") >= F.lit(cutoff).cast("date")))
    if assets is not None:
        rows = rows.join(assets.select("asset"), "asset", "left_semi")
    return rows.select(
        F.col("price").alias("usd"), "asset",
        day_to_timestamp_ntz("day").alias("date"),
        F.lit("history").alias("source"),
        F.unix_micros("_instant").alias("ingest_seq"))


def snapshot_days(lines: DataFrame) -> DataFrame:
    """Each distinct non-null snapshot text with its UTC day (null if unreadable)."""
    texts = lines.where(F.col("snapped_at").isNotNull()).select("snapped_at").distinct()
    return texts.select("snapped_at", utc_day(snapshot_instant("snapped_at")).alias("day"))


def file_assets(lines: DataFrame) -> DataFrame:
    """Each distinct file name with the asset it belongs to, or null."""
    return lines.select("file_name").distinct().select("file_name", tag_asset("file_name").alias("asset"))


def history_file_audit(lines: DataFrame) -> DataFrame:
    """Per history file: its asset, line counts, day range and missing values."""
    day = utc_day(snapshot_instant("snapped_at"))
    audit = lines.withColumn("_day", day).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line_no").alias("n_distinct_lines"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("n_null_price"),
        F.count(F.when(F.col("_day").isNull(), 1)).alias("n_bad_stamp"))
    return audit.select("file_name", tag_asset("file_name").alias("asset"),
                        "n_lines", "n_distinct_lines", "first_day", "last_day",
                        "n_null_price", "n_bad_stamp")


def redownload_diff(lines: DataFrame) -> DataFrame:
    """Lines where a re-downloaded history file differs from the original.

    A re-download ``<asset>-usd-max (N).csv`` is compared with
    ``<asset>-usd-max.csv`` snapshot by snapshot (exact ``snapped_at`` text, or
    none). A snapshot's prices are compared as sets, so repeated lines and
    their order don't matter, and NaN and null equal themselves. One row per
    price that only one file has, or per two of them, smallest first: asset,
    copy (N), snapped_at, original_price, redownload_price and change, which is
    ``only_original`` or ``only_redownload`` where a file lacks the whole
    snapshot, else ``price_changed``.
    """
    price = F.struct("price")
    copies = (lines.where(F.col("file_name").rlike(REDOWNLOAD_PATTERN))
              .select(F.regexp_extract("file_name", REDOWNLOAD_PATTERN, 1).alias("asset"),
                      F.regexp_extract("file_name", REDOWNLOAD_PATTERN, 2).cast("int").alias("copy"),
                      "snapped_at", F.lit(None).alias("original"), price.alias("redownload")))
    originals = (lines.withColumn("asset", tag_asset("file_name")).where(F.col("asset").isNotNull())
                 .join(copies.select("asset", "copy").distinct(), "asset")
                 .select("asset", "copy", "snapped_at", price.alias("original"), F.lit(None).alias("redownload")))
    snapshots = originals.union(copies).groupBy("asset", "copy", "snapped_at").agg(
        F.collect_set("original").alias("original"), F.collect_set("redownload").alias("redownload"))
    change = (F.when(F.size("redownload") == 0, "only_original").when(F.size("original") == 0, "only_redownload")
              .otherwise("price_changed"))
    only = [F.sort_array(F.array_except(a, b)).alias(a) for a, b in (("original", "redownload"), ("redownload", "original"))]
    return (snapshots.select("asset", "copy", "snapped_at", change.alias("change"), *only)
            .select("asset", "copy", "snapped_at", "change", F.explode(F.arrays_zip("original", "redownload")).alias("pair"))
            .select("asset", "copy", "snapped_at", F.col("pair.original.price").alias("original_price"),
                    F.col("pair.redownload.price").alias("redownload_price"), "change"))
