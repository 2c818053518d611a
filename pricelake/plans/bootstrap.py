"""Stand a project up from nothing: history files, first quotes, fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.history import history_raw_rows
from pricelake.plans.fact_build import build_fact_table
from pricelake.plans.ingest import ingest_responses
from pricelake.sinks import raw_table
from pricelake.sources.history_csv import scan_history_csv


def load_history_files(spark: SparkSession, history_folder: str, assets: DataFrame, raw_name: str, root: str) -> str:
    """Recreate the raw table and seed it from history CSV files; returns its folder.

    ``assets`` lists the ids to load; files of others are left out. A repeated
    load starts from an empty table again, so it never doubles rows.
    """
    location = raw_table.recreate_raw_table(spark, raw_name, root)
    raw_table.append_raw(history_raw_rows(scan_history_csv(spark, history_folder), assets), raw_name)
    return location


def bootstrap(spark: SparkSession, history_folder: str, assets: DataFrame, responses: DataFrame,
              raw_name: str, fact_name: str, root: str) -> DataFrame:
    """Seed the raw table, append the landed quotes, then build and publish the fact table.

    Writes the raw table ``raw_name``, the requests without a usable price and
    the fact table ``fact_name``, which it returns. The fact build starts once
    both loads are complete, from these rows alone. Rejects lie under
    ``<root>/rejects`` in a folder named as the raw table's own, so a repeated
    run starts both anew.
    """
    root = root.rstrip("/")
    location = load_history_files(spark, history_folder, assets, raw_name, f"{root}/raw")
    ingest_responses(responses, location, f"{root}/rejects/{location.rsplit('/', 1)[-1]}")
    return build_fact_table(spark, raw_table.read_raw_table(spark, raw_name), fact_name, f"{root}/fact")
