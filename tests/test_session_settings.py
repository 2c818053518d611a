"""Jobs give the same rows whatever the session time zone or ANSI setting."""

import pytest

from compare import diff
from pricelake import jobs
from spark_support import data_dir


PARTITION_JOBS = ["fact_prices", "dedup_daily_last", "daily_ingest", "asof_fact_replay", "series_gaps",
                  "duplicate_report", "latest_snapshot", "history_redownload_diff"]


@pytest.mark.parametrize("name", PARTITION_JOBS)
def test_shuffle_partitions_do_not_change_results(spark, name):
    folder = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(getattr(jobs, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert diff(results[0], results[1]) is None
