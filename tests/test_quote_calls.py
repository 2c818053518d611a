"""Calls to quote services: whatever a caller does becomes a row, in time."""

import threading
import time

from pricelake.sources import quotes


def test_every_call_becomes_a_row(spark, tmp_path):
    def caller(url):  # stands in for a service that raises, hangs or answers
        if "bad" in url:
            raise ValueError("no route")
        if "slow" in url:
            time.sleep(5)
        return 200, "{}", None

    requests = spark.createDataFrame([("good",), ("bad",), ("slow",)], "url string")
    found = {r.url: (r.status, r.error) for r in quotes.call_service(requests, caller, limit=1.0).collect()}
    assert found == {"good": (200, None), "bad": (None, "ValueError: no route"), "slow": (None, "timed out after 1 s")}


def test_threads_make_many_calls(spark):
    def caller(url):  # answers with the name of the thread that called
        return 200, threading.current_thread().name, None

    requests = spark.range(100).selectExpr("cast(id as string) as url").coalesce(1)
    assert len({r.body for r in quotes.call_service(requests, caller, threads=4).collect()}) <= 4


def test_hanging_calls_hold_up_no_others(spark):
    def caller(url):  # stands in for a service that never answers some calls
        if url is None or int(url) % 3 == 0:
            threading.Event().wait()
        return 200, url, None

    urls = [*map(str, range(12)), None, "1"]
    requests = spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1)
    found = quotes.call_service(requests, caller, threads=2, limit=0.5).collect()
    assert [r.url for r in found] == urls
    late = (None, None, "timed out after 0.5 s")
    assert [(r.status, r.body, r.error) for r in found] == [
        late if u is None or int(u) % 3 == 0 else (200, u, None) for u in urls]


def test_calls_are_spread_over_tasks(spark):
    calls = spark.range(1000).selectExpr("cast(id as string) as url")
    assert quotes.spread_calls(calls, None, threads=8).rdd.getNumPartitions() == 8
    assert quotes.spread_calls(calls.limit(3), None, threads=8).rdd.getNumPartitions() == 1
