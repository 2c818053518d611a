"""A raw price table of many appends, with compaction beside running appends.

Each append is a load: a folder of its own, ``<inbox>/load=<id>``, that never
changes. A catalog view names the folders that readers see and the loads that
merged ones have replaced. Compaction first opens a new inbox for later
appends, then merges small loads into one of few large files and repoints the
view, a single catalog operation: readers see every row exactly once at any
moment, and a compaction that fails loses nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import RAW_COLUMNS, RAW_PRICES

LOAD = "load"
# Each folder holds one all-null row under this value, which gives the folder a schema; readers leave it out.
NO_LOAD = "none"
LOADS_PROPERTY = "pricelake.loads"
# Loads below this size are always merged, larger ones only with as many bytes of smaller ones.
SMALL_BYTES = 128 * 1024 * 1024
# Closed inboxes that stay in view, for appends that began before a compaction and end after it.
KEPT_INBOXES = 2

Folders = dict[str, list[str]]


def _open_folder(spark: SparkSession, root: str, kind: str) -> str:
    path = f"{root.rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}"
    spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_PRICES]).write.parquet(f"{path}/{LOAD}={NO_LOAD}")
    return path


def _point_view(spark: SparkSession, name: str, folders: Folders) -> None:
    def loads(merged: list[str]) -> str:
        return ", ".join(f"'{load}'" for load in [NO_LOAD, *merged])

    columns = ", ".join(f"`{c}`" for c in RAW_COLUMNS)
    reads = [f"SELECT {columns} FROM parquet.`{path}` WHERE `{LOAD}` NOT IN ({loads(merged)})" for path, merged in folders.items()]
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{LOADS_PROPERTY}' = '{json.dumps(folders)}') AS {' UNION ALL '.join(reads)}")


def current_folders(spark: SparkSession, name: str) -> Folders:
    """Folders that ``name`` reads, each with its merged loads; the last one is the inbox."""
    return json.loads(spark.sql(f"SHOW TBLPROPERTIES {name} ('{LOADS_PROPERTY}')").first()["value"])


def create_load_table(spark: SparkSession, name: str, root: str) -> str:
    """Make ``name`` an empty table stored under ``root``; returns its inbox."""
    inbox = _open_folder(spark, root, "inbox")
    _point_view(spark, name, {inbox: []})
    return inbox


def append_load(rows: DataFrame, name: str) -> None:
    """Append raw rows as a load of their own, without any duplicate check."""
    *_, inbox = current_folders(rows.sparkSession, name)
    rows.select(*RAW_COLUMNS).write.mode("errorifexists").parquet(f"{inbox}/{LOAD}=l-{uuid.uuid4().hex[:12]}")


def read_load_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of the table."""
    return spark.table(name).select(*RAW_COLUMNS)


def stored_loads(spark: SparkSession, folders: Folders) -> list[tuple[str, str, int]]:
    """Folder, id and bytes of every load in view, smallest first."""
    found = []
    for path, merged in folders.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        load = F.regexp_extract("path", rf"/{LOAD}=([^/]+)/", 1)
        sizes = files.select(load.alias(LOAD), "length").groupBy(LOAD).agg(F.sum("length").alias("bytes"))
        found += [(path, r[LOAD], r.bytes) for r in sizes.where(~F.col(LOAD).isin(NO_LOAD, *merged)).collect()]  # one row a load
    return sorted(found, key=lambda load: (load[2], load[1]))


def merge_loads(spark: SparkSession, name: str, small_bytes: int = SMALL_BYTES) -> Folders:
    """Merge small loads into a new folder; returns the folders to publish.

    A load is merged if it is small or no larger than all smaller ones
    together. So the loads that stay apart double in size from one to the next:
    their number depends on the table's size, and a row is rewritten a few
    times only, however often the table is compacted.
    """
    folders = current_folders(spark, name)
    root = next(iter(folders)).rsplit("/", 1)[0]
    _point_view(spark, name, folders | {_open_folder(spark, root, "inbox"): []})
    loads, chosen, total = stored_loads(spark, folders), [], 0
    for path, load, size in loads:
        if size > max(total, small_bytes):
            break
        chosen.append((path, load))
        total += size
    folders = current_folders(spark, name)
    if len(chosen) < 2:
        return folders
    schema = T.StructType([*RAW_PRICES.fields, T.StructField(LOAD, T.StringType())])
    of = {path: [load for at, load in chosen if at == path] for path in folders}
    rows = reduce(DataFrame.unionByName, (spark.read.schema(schema).parquet(path).where(F.col(LOAD).isin(loads))
                                          for path, loads in of.items() if loads))
    merged = _open_folder(spark, root, "merged")
    rows.select(*RAW_COLUMNS).hint("rebalance").sortWithinPartitions("date", "asset").write.parquet(f"{merged}/{LOAD}=m-0")
    inboxes = [path for path in folders if "/inbox-" in path][-1 - KEPT_INBOXES:]
    left = {path for path, _, _ in loads[len(chosen):]}
    return {merged: []} | {path: folders[path] + of[path] for path in folders if path in left or path in inboxes}


def publish_merged(spark: SparkSession, name: str, folders: Folders) -> None:
    """Make readers see the merged loads in place of those they replace."""
    _point_view(spark, name, folders)


def compact_loads(spark: SparkSession, name: str, small_bytes: int = SMALL_BYTES) -> None:
    """Merge the many small files of past appends into few; appends may go on meanwhile. One compaction runs at a time."""
    publish_merged(spark, name, merge_loads(spark, name, small_bytes))
