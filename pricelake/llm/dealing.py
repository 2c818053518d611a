"""Running totals and ranks within groups that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import stage

ROWS_PER_SHARE = 100_000


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str,
                  stretch: str | None = None) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows before this one in its group.

    A group's rows are dealt into shares by a hash of the ``order`` columns,
    and follow one another by share, then by ``order``. Given ``stretch``, a
    column of small whole numbers, rows of a smaller stretch come first. Only totals of shares
    meet in one task, so no group is too large. The result depends on the rows
    alone; rows equal in every ``order`` column follow each other in any order.
    """
    rows = stage(rows.withColumn("_value", value), "dealt")
    shares = 1 + rows.count() // ROWS_PER_SHARE
    rows = rows.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)) + (F.col(stretch) * shares if stretch else 0))
    totals = rows.groupBy(F.col(group).alias("_group"), "_share").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy("_group").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", F.col("_share").alias("_of"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_share").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_before", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_share") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_start"))
            .drop("_value", "_share", "_group", "_of", "_start", "_before"))
