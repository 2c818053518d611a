"""Running per-day counts of raw rows, assets and fallback rows.

Spark's streaming aggregation keeps one running count per (day, asset) in
its checkpointed state; no watermark is set, so late rows still count
toward their own day.  Each micro-batch logs the pairs it changed with their
running totals, and the report folds them into a table of pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.sinks.monthly import MonthlyTable
from pricelake.streaming.batch_log import BATCH, BatchLog, fold_batches

PAIR = ["day", "asset"]
TOTALS = ["n_rows", "n_fallback"]
PAIRS = MonthlyTable((*PAIR, *TOTALS), (
    T.StructField("day", T.DateType()), T.StructField("asset", T.StringType()),
    *(T.StructField(c, T.LongType()) for c in (*TOTALS, BATCH))), date="day")


def pair_counts(raw: DataFrame) -> DataFrame:
    """Rows and fallback rows per (day, asset); null assets form their own pair."""
    rows = raw.where(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("source") == "fallback", 1)).alias("n_fallback"))


def start_daily_counts_stream(raw_stream: DataFrame, log_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the running pair counts of a raw-row stream in the log ``log_dir``."""
    writer = (pair_counts(raw_stream).writeStream.outputMode("update")
              .foreachBatch(BatchLog(log_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts(spark: SparkSession, name: str, root: str, log_dir: str) -> DataFrame:
    """Per day: rows, distinct non-null assets and fallback rows so far.

    Table ``name``, stored under ``root``, holds the pairs and is brought up to date first.
    """
    pairs = fold_batches(spark, PAIRS, name, root, log_dir, PAIR, lambda rows: rows)
    return pairs.groupBy("day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("asset").alias("n_assets"),
        F.sum("n_fallback").cast("long").alias("n_fallback"))
