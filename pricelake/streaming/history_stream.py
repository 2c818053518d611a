"""Load history CSV files as they land, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.history import HISTORY_CUTOFF, history_raw_rows
from pricelake.schemas import RAW_COLUMNS
from pricelake.sources.history_csv import stream_history_csv


def start_history_stream(spark: SparkSession, landing_dir: str, assets: DataFrame,
                         raw_dir: str, checkpoint: str, cutoff: str = HISTORY_CUTOFF,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append the history rows of every new file in ``landing_dir`` to ``raw_dir``.

    The file source records which files it has read in the checkpoint and the
    file sink logs committed files, so each file is loaded exactly once even
    across restarts.  Files not named ``*-usd-max.csv`` are never read.
    """
    lines = stream_history_csv(spark, landing_dir, max_files_per_trigger)
    rows = history_raw_rows(lines, assets, cutoff).select(*RAW_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(raw_dir)
