"""Daily ingest: decide every request, then append prices and write rejects.

All requests of a run are decided and staged before anything is
written, so an append never holds part of a run's decisions.  Requests
without a usable price go to a rejects table instead of failing the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.responses import REQUEST_KEY, decide_requests, resolved_rows, unresolved_requests
from pricelake.schemas import RAW_COLUMNS
from pricelake.sinks.raw_table import append_raw_path
from pricelake.session import stage


@dataclass
class IngestResult:
    appended: DataFrame
    rejects: DataFrame


def ingest_responses(responses: DataFrame, raw_path: str, rejects_path: str,
                     fallback_since=None) -> IngestResult:
    """Resolve landed responses and append the prices to the raw folder.

    Returns the rows this run appended and the rejects it wrote, from the
    decisions that it stored before writing either.
    """
    decided = stage(decide_requests(responses, fallback_since=fallback_since), "decided")
    unresolved_requests(decided).write.mode("append").parquet(rejects_path)
    append_raw_path(resolved_rows(decided), raw_path)
    return IngestResult(resolved_rows(decided), unresolved_requests(decided))


def ingest_complete_runs(requests: DataFrame, responses: DataFrame, raw_path: str, kept_back_path: str) -> IngestResult:
    """Append the prices of those scheduled runs whose requests all got one.

    ``requests`` names each run's requests (run_id and the request's key). A
    run with a request that has no landed answer, no usable price or no valid
    run day is kept back whole and reported with its number of open requests,
    so it can be run again. All complete runs are appended by one write.
    """
    listed = requests.select("run_id", *REQUEST_KEY).distinct()
    prices = resolved_rows(decide_requests(responses), keep=("logical_date",)).withColumn("resolved", F.lit(True))
    joined = stage(listed.join(prices, REQUEST_KEY, "left"), "run-requests")
    runs = joined.groupBy("run_id").agg(F.count(F.when(F.col("resolved").isNull(), 1)).alias("open_requests"))
    kept_back = stage(runs.where("open_requests > 0"), "kept-back")
    kept_back.write.mode("append").parquet(kept_back_path)
    complete = joined.join(kept_back, "run_id", "left_anti").select("run_id", *RAW_COLUMNS)
    append_raw_path(complete, raw_path)
    return IngestResult(complete, kept_back)


def ingested_rows(responses: DataFrame, fallback_since=None) -> DataFrame:
    """The rows a daily ingest appends, computed without writing anything."""
    return resolved_rows(decide_requests(responses, fallback_since=fallback_since))



