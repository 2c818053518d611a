"""Tables stored by month and published as a whole.

Rows lie in folders partitioned by month. A build writes a complete new
folder; a merge writes only the months it changes, to a folder of their own.
Then the catalog view that readers use is repointed. Replacing a view is a
single catalog operation, so readers see the old table or the new one, never a
partial one, and a write that fails leaves the previous state in place. No
stored file is ever touched.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "month"
# Every folder holds one all-null row under this partition value, written once
# all data is committed: a folder without it is incomplete.  It also makes the
# schema readable when a build produced no rows.  Readers filter the partition
# out, so it is pruned before any of its files is opened.
EMPTY_MONTH = "0000-00"
NO_MONTH = "none"
# What the view reads: folders, each with the months that a later one replaced.
PARTS_PROPERTY = "pricelake.parts"
# Folders that a table may be spread over before it is written as a whole again.
MAX_PARTS = 50

Parts = dict[str, list[str]]


def folder_number(path: str) -> int:
    """The number in a folder's name; folders are read in its order."""
    return int(re.search(r"[vm]-(\d+)-[0-9a-f]+/?$", path)[1])


def with_part(parts: Parts, path: str, months: list[str]) -> Parts:
    """The parts after a folder that replaces ``months`` joins them."""
    return {old: sorted({*replaced, *months}) for old, replaced in parts.items()} | {path: []}


@dataclass(frozen=True)
class MonthlyTable:
    """The columns that readers see, all stored ones, and the column that gives a row's month."""

    columns: tuple[str, ...]
    stored: tuple[T.StructField, ...]
    date: str = "date"

    def with_month(self, df: DataFrame) -> DataFrame:
        """Add the ``yyyy-MM`` partition value of each row's date; rows without a date have one of their own."""
        return df.withColumn(PARTITION, F.coalesce(F.date_format(self.date, "yyyy-MM"), F.lit(NO_MONTH)))

    def write_months(self, df: DataFrame, root: str, kind: str = "v", after: Iterable[str] = ()) -> str:
        """Write rows as a new month-partitioned folder; returns its path.

        The folder's number is the time in milliseconds, but always above those
        of the folders in ``after``, on which it builds: a clock that was set
        back doesn't change the order in which folders are read.

        Stored columns that ``df`` lacks are null. Rows are rebalanced by month
        before the write: with adaptive execution Spark splits a large month
        over several tasks and merges small ones, so each month becomes a few
        well-sized files rather than one file per task. Within a file rows are
        sorted by asset and date, so a dashboard reading one asset skips the
        other row groups.
        """
        number = max([int(time.time() * 1000), *(folder_number(old) + 1 for old in after)])
        path = f"{root.rstrip('/')}/{kind}-{number}-{uuid.uuid4().hex[:8]}"
        columns = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.stored]
        rows = self.with_month(df.select(*columns)).hint("rebalance", PARTITION).sortWithinPartitions("asset", self.date)
        rows.write.mode("errorifexists").partitionBy(PARTITION).parquet(path)
        marker = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.stored])
        marker.write.parquet(f"{path}/{PARTITION}={EMPTY_MONTH}")
        return path

    def point_view(self, spark: SparkSession, name: str, parts: Parts) -> None:
        """Atomically make ``name`` read these folders, each without its replaced months."""
        def months(replaced: list[str]) -> str:
            return ", ".join(f"'{m}'" for m in [EMPTY_MONTH, *replaced])

        cols = ", ".join(f"`{c}`" for c in self.columns)
        reads = [f"SELECT {cols} FROM parquet.`{path}` WHERE `{PARTITION}` NOT IN ({months(replaced)})"
                 for path, replaced in parts.items()]
        spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{PARTS_PROPERTY}' = '{json.dumps(parts)}') "
                  f"AS {' UNION ALL '.join(reads)}")

    def publish(self, spark: SparkSession, df: DataFrame, name: str, root: str, after: Iterable[str] | None = None) -> str:
        """Write a complete new version, then publish it under ``name``.

        It follows the folders in ``after``, by default those that ``name`` reads.
        """
        if after is None:
            after = self.current_parts(spark, name) if spark.catalog.tableExists(name) else ()
        path = self.write_months(df, root, after=after)
        self.point_view(spark, name, {path: []})
        return path

    def current_parts(self, spark: SparkSession, name: str) -> Parts:
        """Folders that ``name`` reads, oldest first, each with its replaced months."""
        rows = spark.sql(f"SHOW TBLPROPERTIES {name} ('{PARTS_PROPERTY}')").collect()
        return json.loads(rows[0]["value"])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The published rows."""
        return spark.table(name).select(*self.columns)

    def read_parts(self, spark: SparkSession, parts: Parts, where: Column | None = None) -> DataFrame:
        """Stored rows with all their columns; a condition on the month keeps files of other months unread."""
        schema = T.StructType([*self.stored, T.StructField(PARTITION, T.StringType())])
        wanted = F.lit(True) if where is None else where
        reads = [spark.read.schema(schema).parquet(path).where(wanted & ~F.col(PARTITION).isin([EMPTY_MONTH, *replaced]))
                 .select(*[f.name for f in self.stored]) for path, replaced in parts.items()]
        return reduce(DataFrame.unionByName, reads)

    def replace_months(self, rows: DataFrame, root: str, parts: Parts, months: list[str]) -> Parts:
        """Write ``rows``, which hold every row of ``months``, to a new folder; returns the parts with it."""
        return with_part(parts, self.write_months(rows, root, "m", parts), months)

    def stored_parts(self, spark: SparkSession, root: str) -> Parts:
        """The newest complete version under ``root`` and the complete merges after it, as the file names tell.

        Storage outlives a session's catalog, so a new process finds the table this way.
        There are none if the folder doesn't exist.
        """
        path = F.col("path")
        pattern = rf"/([vm]-\d+-[0-9a-f]+)/{PARTITION}=([^/]+)/"
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        held = (files.select(F.regexp_extract(path, pattern, 1).alias("folder"), F.regexp_extract(path, pattern, 2).alias("month"))
                .groupBy("folder").agg(F.collect_set("month").alias("months"))
                .where((F.col("folder") != "") & F.array_contains("months", EMPTY_MONTH)).collect())  # one row a build or merge
        parts: Parts = {}
        for folder, months in sorted(held, key=lambda r: folder_number(r.folder)):
            at = f"{root.rstrip('/')}/{folder}"
            parts = {at: []} if folder.startswith("v") else with_part(parts, at, [m for m in months if m != EMPTY_MONTH])
        return parts
