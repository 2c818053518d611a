"""A running latest known price per asset, late rows included.

The per-asset state is one struct, kept by Spark's streaming aggregation in
the checkpointed state store: the greatest (date, ingest_seq, usd) seen.  A
late row with an older date can never replace it.  After each micro-batch
the full table -- one row per asset -- is published as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.prices import is_finite
from pricelake.sinks.snapshots import publish_snapshot

LATEST_COLUMNS = ["asset", "date", "usd", "ingest_seq"]


def latest_prices(raw: DataFrame) -> DataFrame:
    """Per asset the candidate row with the greatest date, then ingest_seq, then usd."""
    candidates = raw.where(F.col("asset").isNotNull() & F.col("date").isNotNull()
                           & F.coalesce(is_finite("usd"), F.lit(False)))
    best = F.max(F.struct("date", "ingest_seq", "usd")).alias("r")
    return candidates.groupBy("asset").agg(best).select("asset", "r.date", "r.usd", "r.ingest_seq")


def start_latest_price_stream(spark: SparkSession, raw_stream: DataFrame, name: str,
                              root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Publish the latest price table ``name`` after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch.sparkSession, batch.select(*LATEST_COLUMNS), name, root)

    writer = (latest_prices(raw_stream).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
