"""Physical plans keep the properties that make the jobs scale.

* every shuffle of raw rows is preceded by a map-side partial aggregate;
* no job multiplies rows through a cartesian or nested-loop join;
* relational jobs run without Python;
* filters reach the scan.
"""

import re

import pytest

from pricelake import jobs
from spark_support import data_dir

RELATIONAL = ["fact_prices", "dedup_daily", "source_failover", "unresolved_requests", "failover_rate",
              "backfill_requests", "duplicate_report", "series_gaps", "coverage_by_asset", "source_mix",
              "latest_snapshot", "daily_change", "approx_price_quantiles", "approx_distinct_assets",
              "history_file_audit", "watchlist_symbol_check", "price_outlier_model", "rolling_stats_calendar"]


def plan_of(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_and_no_pair_explosion(spark, name):
    plan = plan_of(spark, name)
    assert "Python" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["source_failover", "failover_rate", "json_nested_price", "cast_price", "spot_price"])
def test_bodies_are_parsed_once(spark, name):
    assert plan_of(spark, name).count("from_json") == 1


@pytest.mark.parametrize("name", ["dedup_daily", "source_failover", "duplicate_report", "coverage_by_asset",
                                  "approx_price_quantiles", "latest_snapshot"])
def test_raw_rows_are_reduced_before_the_first_shuffle(spark, name):
    plan = plan_of(spark, name)
    lines = plan.split("\n")
    # The exchange closest to the scan is the last one printed; just below it
    # must sit a partial aggregate, not the scanned rows themselves.
    last = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[last + 1:])
    assert re.search(r"partial_|Aggregate\(keys=.*functions=\[partial|Aggregate", below.split("Scan")[0])


def test_cutoff_reaches_the_scan(spark):
    plan = plan_of(spark, "filter_since")
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-09-01T00:00)]" in plan


def test_asset_filter_reaches_the_scan(spark):
    assert "EqualTo(asset,quixa)" in plan_of(spark, "filter_asset")


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(spark, "series_gaps")
    assert "ReadSchema: struct<asset:string,date:timestamp_ntz>" in plan
