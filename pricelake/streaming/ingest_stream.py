"""Streaming daily ingest: landed responses in, one price per resolved request out.

A request's answers may land in any order and weeks apart. Spark keeps one
running decision per request as a streaming aggregate: the best usable answer
so far, by the rules of the batch ingest. Redelivered answers change nothing.
Each micro-batch logs the decisions it changed, and :func:`publish_ingested`
folds them into a raw price table that any reader can use. So the table equals
the batch ingest over all answers landed so far, whatever the batch
boundaries, and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.responses import REQUEST_KEY, decide_requests, resolved_rows
from pricelake.schemas import RAW_COLUMNS, RAW_PRICES
from pricelake.sinks.monthly import MonthlyTable
from pricelake.streaming.batch_log import BATCH, BatchLog, fold_batches

# Raw price rows; the run day's text completes the key of the request behind each.
INGESTED = MonthlyTable(tuple(RAW_COLUMNS), (
    *RAW_PRICES.fields, T.StructField("logical_date", T.StringType()), T.StructField(BATCH, T.LongType())))


def start_ingest_stream(responses: DataFrame, decisions_dir: str, checkpoint: str,
                        available_now: bool = True, write=None) -> StreamingQuery:
    """Start the ingest over a streaming DataFrame of landed responses."""
    writer = (decide_requests(responses).writeStream.outputMode("update")
              .foreachBatch(write or BatchLog(decisions_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish_ingested(spark: SparkSession, name: str, root: str, decisions_dir: str) -> DataFrame:
    """Bring raw price table ``name``, stored under ``root``, up to date with the stream's decisions; returns it."""
    return fold_batches(spark, INGESTED, name, root, decisions_dir, REQUEST_KEY,
                        lambda decided: resolved_rows(decided, keep=("logical_date", BATCH)))
