"""The append-only raw price table.

The table is an external Parquet table in the catalog.  Recreating it points
the name at a fresh, empty folder; earlier folders are left in place, so a
recreate never deletes data.  Appends run as one Spark write job, whose
commit protocol publishes all task files at job commit, so a failed append
adds no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import RAW_COLUMNS, RAW_PRICES


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def recreate_raw_table(spark: SparkSession, name: str, root: str) -> str:
    """Point ``name`` at a new empty folder under ``root``; returns that folder."""
    location = f"{root.rstrip('/')}/raw-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], RAW_PRICES).write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(RAW_PRICES)}) USING parquet LOCATION '{location}'")
    return location


def _clustered(rows: DataFrame) -> DataFrame:
    # Sorting each task's rows by date (a local sort, no shuffle) keeps the
    # Parquet row-group statistics tight, so the fact cutoff and date-range
    # filters pushed into later scans skip whole row groups.
    return rows.select(*RAW_COLUMNS).sortWithinPartitions("date", "asset")


def append_raw(rows: DataFrame, name: str) -> None:
    """Append rows by column name, without any duplicate check."""
    _clustered(rows).write.mode("append").insertInto(name)


def append_raw_path(rows: DataFrame, path: str) -> None:
    """Append rows to a raw-table folder given by path."""
    _clustered(rows).write.mode("append").parquet(path)


def read_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """The raw table as stored, in declared column order."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).select(*RAW_COLUMNS)
