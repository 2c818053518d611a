"""Fact build: cutoff, one row per asset and day, rolling statistics, publish.

Physical plan: a Parquet scan with the cutoff pushed into it, a map-side
partial dedup, one exchange on (asset, date), a second exchange on asset
carrying only deduplicated rows, one sort, one window operator.  No join and
no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.series import FACT_CUTOFF, WINDOW_ROWS, kept_rows, with_rolling_stats
from pricelake.plans.merge import stored_columns
from pricelake.sinks import fact_table


def build_fact_table(spark: SparkSession, raw: DataFrame, name: str, root: str,
                     cutoff=FACT_CUTOFF, window_rows: int = WINDOW_ROWS,
                     keep: str = "first") -> DataFrame:
    """Compute the fact rows, write them as a new version and publish it.

    The previous version stays readable until the new one is complete; if
    any step fails, ``name`` still reads the previous version.
    """
    rows = with_rolling_stats(kept_rows(raw, cutoff, keep), window_rows, *stored_columns(window_rows))
    fact_table.publish(spark, rows, name, root)
    return fact_table.read_fact(spark, name)
