"""A stream's running results: logged batch by batch, then folded into a table.

In update mode each micro-batch emits the keys it changed, with their whole
new values. They are written to ``<log>/batch_id=<b>``, which a replayed batch
overwrites with the same rows. Folding puts the latest row of each key into a
table stored by month, writing only the months that new batches change, so
readers of the table never see the log and their cost doesn't grow with the
number of batches. Folded batches are not read again and may expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import stage
from pricelake.sinks.monthly import MAX_PARTS, PARTITION, MonthlyTable

BATCH = "batch_id"


class BatchLog:
    """The ``foreachBatch`` writer of the log."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/{BATCH}={batch_id}")


def latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key's latest batch."""
    rest = [c for c in rows.columns if c not in (*key, BATCH)]
    latest = F.max_by(F.struct(*rest, F.col(BATCH).cast("bigint").alias(BATCH)), BATCH)
    return rows.groupBy(*key).agg(latest.alias("row")).select(*key, "row.*")


def fold_batches(spark: SparkSession, table: MonthlyTable, name: str, root: str, log: str, key: list[str],
                 shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold the batches logged since the last call into table ``name``, stored under ``root``; returns the table.

    ``shape`` turns logged rows into rows of the table, which keep the key and
    ``batch_id``; a key's month never changes. A call that fails leaves the
    table as it was, and the next one folds the same batches.
    """
    parts = table.current_parts(spark, name) if spark.catalog.tableExists(name) else table.stored_parts(spark, root)
    batches = spark.read.parquet(log)
    if parts:
        *_, newest = parts
        done = table.read_parts(spark, {newest: []}).agg(F.max(BATCH)).first()[0]
        batches = batches.where(F.col(BATCH) > (-1 if done is None else done))
    fresh = stage(shape(latest_rows(batches, key)), "folded")
    if not parts:
        parts = {table.write_months(fresh, root): []}
    else:
        months = [r.month for r in table.with_month(fresh).select(PARTITION).distinct().collect()]  # as many as the calendar has
        if months:
            old = table.read_parts(spark, parts, F.col(PARTITION).isin(months))
            parts = table.replace_months(latest_rows(old.unionByName(fresh), key), root, parts, months)
    if len(parts) > MAX_PARTS:
        parts = {table.write_months(table.read_parts(spark, parts), root, after=parts): []}
    table.point_view(spark, name, parts)
    return table.read(spark, name)
