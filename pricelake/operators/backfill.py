"""Backfill planning: which (asset, day) pairs still need a fetch.

Each listed asset expands to its run days with ``explode(sequence(...))`` --
a per-row generator, not a join -- and the loaded pairs are removed with an
anti-join on the exact key.  The loaded side is reduced to distinct pairs
before its shuffle, so re-appended days of a hot asset cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.dates import format_request_date
from pricelake.functions.urls import fill_template

BACKFILL_START = "2025-10-20"


def backfill_requests(assets: DataFrame, raw: DataFrame, start=BACKFILL_START,
                      end=None) -> DataFrame:
    """Listed assets on every day from start to end (inclusive) not yet loaded.

    ``end`` defaults to today.  A start after the end gives no rows.
    """
    s = F.lit(str(start)).cast("date")
    e = F.current_date() if end is None else F.lit(str(end)).cast("date")
    days = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    wanted = assets.select("asset", F.explode(days).alias("run_date"))
    loaded = (raw.where(F.col("asset").isNotNull()
                        & (F.col("date") == F.to_date("date").cast("timestamp_ntz"))
                        & (F.col("date") >= s.cast("timestamp_ntz"))
                        & (F.col("date") <= e.cast("timestamp_ntz")))
              .select("asset", F.to_date("date").alias("run_date")).distinct())
    return wanted.join(loaded, ["asset", "run_date"], "left_anti")


def request_urls(requests: DataFrame, symbols: DataFrame, primary_template: str,
                 fallback_template: str) -> DataFrame:
    """Primary and fallback addresses for each (asset, run_date) request.

    The fallback address uses the asset's ticker as stored; an asset without
    one gets a null fallback address.
    """
    with_symbol = requests.join(symbols.select("asset", "symbol"), "asset", "left")
    primary = fill_template(primary_template, id=F.col("asset"),
                            day=format_request_date("run_date"))
    fallback = fill_template(fallback_template, symbol=F.col("symbol"))
    return with_symbol.select("asset", "run_date", primary.alias("primary_url"),
                              fallback.alias("fallback_url"))
