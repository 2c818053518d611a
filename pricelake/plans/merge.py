"""Incremental fact merge: fold more raw rows into the stored fact table.

The stored fact rows carry the load order of the raw row each was made from,
so the merge can tell for any raw row, late or early, whether a rebuild would
keep it instead. A key that is new or changes its row alters that row and the
later rows of its asset whose frames hold it, no others. The merge finds
exactly those, using the prices already stored for their frames -- the raw
history is not re-read -- and writes only the months that hold one. It reads
the months from one frame before the first incoming row on, and older ones
only for assets whose frames reach further back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.series import FACT_CUTOFF, KEY, LOAD_ORDER, WINDOW_ROWS, kept_rows, series_window, with_rolling_stats
from pricelake.schemas import RAW_COLUMNS
from pricelake.session import stage
from pricelake.sinks import fact_table
from pricelake.sinks.monthly import MAX_PARTS, PARTITION, Parts


def stored_columns(window_rows: int = WINDOW_ROWS) -> list[Column | str]:
    """What a stored fact row has besides the columns of the fact table."""
    return [*fact_table.LOAD_COLUMNS, F.count(F.lit(1)).over(series_window(window_rows)).alias(fact_table.FRAME_ROWS)]


def changed_fact_rows(stored: DataFrame, incoming: DataFrame, window_rows: int = WINDOW_ROWS, keep: str = "first") -> DataFrame:
    """Stored fact rows that incoming ones add or change, with their new values.

    Both hold one row per key; ``stored`` has the series of the incoming assets
    from one frame before their first incoming row on.
    """
    # of rows equal in their whole load order the stored one stays
    old, new = (0, 1) if keep == "first" else (1, 0)
    both = (stored.select(*RAW_COLUMNS, F.lit(old).alias("origin"))
            .unionByName(incoming.select(*RAW_COLUMNS, F.lit(new).alias("origin"))))
    best = (F.min if keep == "first" else F.max)(F.struct(*LOAD_ORDER, "origin"))
    # at most two rows a key are left, so one shuffle by asset serves both the choice and the frames
    series = both.repartition("asset").groupBy(*KEY).agg(best.alias("row")).select(*KEY, "row.*")
    changed = F.max(F.col("origin") == new).over(series_window(window_rows)).alias("changed")
    return with_rolling_stats(series, window_rows, *stored_columns(window_rows), changed).where("changed").drop("changed")


def rows_in_reach(spark: SparkSession, parts: Parts, incoming: DataFrame, first_day: dt.datetime, window_rows: int) -> DataFrame:
    """The incoming assets' stored rows, from at least one frame before each asset's first incoming row on."""
    month, since = F.col(PARTITION), f"{first_day - dt.timedelta(days=window_rows - 1):%Y-%m}"
    assets = incoming.groupBy("asset").agg(F.min("date").alias("first"))
    near = fact_table.read_parts(spark, parts, month >= since).join(assets, "asset")
    seen = near.groupBy("asset").agg(F.count(F.when(F.col("date") < F.col("first"), 1)).alias("earlier"),
                                     F.min_by(fact_table.FRAME_ROWS, "date").alias("frame"))
    whole = seen.where((F.col("earlier") >= window_rows - 1) | (F.col("frame") == 1))  # or the series begins there
    further = assets.join(whole, "asset", "left_anti").select("asset")
    near = near.drop("first")
    if further.isEmpty():
        return near
    return near.unionByName(fact_table.read_parts(spark, parts, month < since).join(further, "asset", "left_semi"))


def merge_into(spark: SparkSession, name: str, root: str, parts: Parts, raw: DataFrame,
               cutoff=FACT_CUTOFF, window_rows: int = WINDOW_ROWS, keep: str = "first") -> Parts:
    """Merge raw rows into the fact table stored in ``parts`` and publish the result as ``name``.

    Returns the folders that it is stored in now. Readers see all changes at
    once; a merge that fails changes nothing.
    """
    incoming = stage(kept_rows(raw, cutoff, keep), "incoming")
    first_day = incoming.agg(F.min("date")).first()[0]
    if first_day is not None:
        stored = rows_in_reach(spark, parts, incoming, first_day, window_rows)
        changed = stage(changed_fact_rows(stored, incoming, window_rows, keep), "changed_facts")
        # as many as the calendar has
        months = [r.month for r in fact_table.with_month(changed).select(PARTITION).distinct().collect()]
        if months:
            unchanged = fact_table.read_parts(spark, parts, F.col(PARTITION).isin(months)).join(changed.select(*KEY), KEY, "left_anti")
            parts = fact_table.replace_months(unchanged.unionByName(changed), root, parts, months)
    if len(parts) > MAX_PARTS:
        return {fact_table.publish(spark, fact_table.read_parts(spark, parts), name, root, after=parts): []}
    fact_table.point_view(spark, name, parts)
    return parts


def merge_rows(spark: SparkSession, name: str, raw: DataFrame, cutoff=FACT_CUTOFF,
               window_rows: int = WINDOW_ROWS, keep: str = "first") -> DataFrame:
    """Merge raw rows into the published fact table; returns the table.

    The result equals a rebuild from all raw rows so far. ``cutoff``,
    ``window_rows`` and ``keep`` must be those the stored table was built with.
    """
    parts = fact_table.current_parts(spark, name)
    root = fact_table.current_location(spark, name).rsplit("/", 1)[0]
    merge_into(spark, name, root, parts, raw, cutoff, window_rows, keep)
    return fact_table.read_fact(spark, name)
