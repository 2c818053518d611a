"""Route landed responses without a usable price to a quarantine sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.responses import quarantine_reason, with_prices

QUARANTINE_COLUMNS = ["response_id", "asset", "logical_date", "source", "status", "reason"]


def start_quarantine_stream(responses: DataFrame, quarantine_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append each response lacking a usable price, once, with its reason.

    Each answer is classified as it arrives and only quarantined ones go on:
    redeliveries among them are dropped by streaming deduplication on
    response_id, whose state therefore holds only quarantined ids.  The file
    sink commits each micro-batch exactly once.
    """
    bad = (with_prices(responses).withColumn("reason", quarantine_reason())
           .where(F.col("reason").isNotNull()))
    deduped = bad.select(*QUARANTINE_COLUMNS).dropDuplicates(["response_id"])
    writer = (deduped.writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(quarantine_dir)
