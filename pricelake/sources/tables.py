"""Stored tables, always read with their declared schema.

A table is given by one or more paths (Parquet files or folders).  The raw
price table in particular may be a base snapshot plus folders appended by
later runs; all of them are read as one DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_parquet(spark: SparkSession, schema, paths) -> DataFrame:
    """Read Parquet with a declared schema, keeping only its columns in order."""
    df = spark.read.schema(schema).parquet(*_paths(paths))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_raw_prices(spark: SparkSession, paths) -> DataFrame:
    """The raw price table: usd, asset, date (no zone), source, ingest_seq."""
    return read_parquet(spark, schemas.RAW_PRICES, paths)


def read_fetch_responses(spark: SparkSession, paths) -> DataFrame:
    """Landed answers of the daily quote fetch."""
    return read_parquet(spark, schemas.FETCH_RESPONSES, paths)


def read_history_rows(spark: SparkSession, paths) -> DataFrame:
    """History CSV lines already landed as a table (file name, line number, fields)."""
    return read_parquet(spark, schemas.HISTORY_ROWS, paths)


def read_symbol_map(spark: SparkSession, paths) -> DataFrame:
    """Asset id to fallback ticker."""
    return read_parquet(spark, schemas.SYMBOL_MAP, paths)


def read_watchlist(spark: SparkSession, paths) -> DataFrame:
    """Named lists of tracked asset ids."""
    return read_parquet(spark, schemas.WATCHLIST, paths)


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
