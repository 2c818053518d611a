"""History CSV files: one headed file of daily snapshots per asset.

The asset is only in the file name, ``{asset}-usd-max.csv``.  Other files in
the folder, such as second downloads named ``... (1).csv``, are skipped by the
scan's glob filter before any byte of them is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas

HISTORY_GLOB = "*-usd-max.csv"


def _reader(spark: SparkSession, streaming: bool = False):
    r = spark.readStream if streaming else spark.read
    return (r.schema(schemas.HISTORY_CSV)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("pathGlobFilter", HISTORY_GLOB))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        "snapped_at", "price", "market_cap", "total_volume")


def scan_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the folder's history files with its file's base name."""
    return _with_file_name(_reader(spark).csv(folder))


def stream_history_csv(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The same scan as a stream: each new file in the folder is read once."""
    r = _reader(spark, streaming=True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file_name(r.csv(folder))
