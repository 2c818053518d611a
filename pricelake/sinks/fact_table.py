"""The published fact table.

Each build writes a complete new version, a merge only the months it changes;
see :mod:`pricelake.sinks.monthly`. The version merged into stays as it was
built, so an earlier one can be published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import FACT_COLUMNS, FACT_PRICES, RAW_PRICES
from pricelake.sinks.monthly import EMPTY_MONTH, PARTITION, MonthlyTable

# Stored beside the fact rows, for merges only: the load order of the raw row
# behind each, and the number of rows in its frame, which tells where a series begins.
LOAD_COLUMNS = ["source", "ingest_seq"]
FRAME_ROWS = "frame_rows"
TABLE = MonthlyTable(tuple(FACT_COLUMNS), (
    *FACT_PRICES.fields, *(RAW_PRICES[c] for c in LOAD_COLUMNS), T.StructField(FRAME_ROWS, T.LongType())))

with_month = TABLE.with_month
point_view = TABLE.point_view
publish = TABLE.publish
current_parts = TABLE.current_parts
read_fact = TABLE.read
read_parts = TABLE.read_parts
replace_months = TABLE.replace_months
stored_parts = TABLE.stored_parts


def current_location(spark: SparkSession, name: str) -> str:
    """Folder of the version ``name`` reads, apart from months merged later."""
    return next(iter(current_parts(spark, name)))


VERSION_PATTERN = r"/(v-(\d+)-[0-9a-f]+)/"


def list_versions(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Every complete version under ``root``: files, bytes, rows, months, build time.

    The listing and the row counts come from Spark itself: files are found by
    a recursive Parquet scan that reads no data columns, so counts come from
    file footers.  ``current`` marks the version ``name`` reads, with or without
    months merged later.
    Columns: version, built_at, files, bytes, rows, months, current.
    """
    files = (spark.read.option("recursiveFileLookup", "true").parquet(root)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_size").alias("size")))
    month = F.regexp_extract("path", r"/month=([^/]+)/", 1)
    per_file = files.groupBy("path", "size").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_file.select(
        F.regexp_extract("path", VERSION_PATTERN, 1).alias("version"),
        F.regexp_extract("path", VERSION_PATTERN, 2).cast("long").alias("ms"),
        month.alias("month"), "size", "n").where("version <> ''")
    versions = tagged.groupBy("version", "ms").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum(F.when(F.col("month") != EMPTY_MONTH, F.col("n")).otherwise(0)).alias("rows"),
        F.count_distinct(F.when(F.col("month") != EMPTY_MONTH, F.col("month"))).alias("months"),
        F.bool_or(F.col("month") == EMPTY_MONTH).alias("complete")).where("complete")
    current = current_location(spark, name).rstrip("/").rsplit("/", 1)[-1] if spark.catalog.tableExists(name) else ""
    return versions.select(
        "version", F.timestamp_millis("ms").alias("built_at"), "files", "bytes", "rows", "months",
        (F.col("version") == F.lit(current)).alias("current"))


def rollback(spark: SparkSession, name: str, root: str, version: str) -> None:
    """Make ``name`` read an earlier version again; one catalog operation.

    Fails, changing nothing, if the version is missing or incomplete.
    """
    path = f"{root.rstrip('/')}/{version}"
    spark.read.parquet(f"{path}/{PARTITION}={EMPTY_MONTH}")
    point_view(spark, name, {path: []})
