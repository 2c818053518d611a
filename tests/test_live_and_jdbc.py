"""Live ingest with injected callers, and the raw table over JDBC."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pricelake.operators import series
from pricelake.plans.live_ingest import fetch_and_ingest, live_requests
from pricelake.schemas import RAW_PRICES
from pricelake.sources.jdbc import append_raw_jdbc, ingest_seq_bounds, read_raw_jdbc


def primary_service(url):
    # Made-up answers for the test: the price depends only on the asset id.
    asset = url.split("/coins/")[1].split("/")[0]
    answers = {
        "ok": (200, json.dumps({"market_data": {"current_price": {"usd": 10.5}}}), None),
        "zero": (200, json.dumps({"market_data": {"current_price": {"usd": "0"}}}), None),
        "limited": (429, "Too Many Requests", "HTTP Error 429"),
        "down": (None, None, "timed out after 10 s"),
        "html": (200, "<!DOCTYPE html><html></html>", None),
        "orphan": (500, "", "HTTP Error 500"),
        "a%20b": (503, "", "HTTP Error 503"),
    }
    return answers[asset]


def fallback_service(url):
    # Made-up answers for the test: the price depends only on the ticker.
    symbol = url.split("symbol=")[1]
    answers = {
        "LIM": (200, json.dumps({"symbols": [{"last": "11.25"}]}), None),
        "DWN": (200, json.dumps({"symbols": [{"last": 11.25}, {"last": 99}]}), None),
        "HTM": (200, json.dumps({"symbols": []}), None),
        "SP%20C": (200, json.dumps({"symbols": [{"last": "12"}]}), None),
    }
    return answers[symbol]


def test_live_ingest_fails_over_only_when_needed(spark, tmp_path):
    assets = spark.createDataFrame([(a,) for a in ["ok", "zero", "limited", "down", "html", "orphan", "a b"]],
                                   "asset string")
    symbols = spark.createDataFrame([("ok", "OK"), ("limited", "LIM"), ("down", "DWN"), ("html", "HTM"),
                                     ("a b", "SP C")], "asset string, symbol string")
    requests = live_requests(assets, "2026-06-30", 1_782_800_000_000_000).unionByName(
        spark.createDataFrame([("ok", "2026-02-31", 5)], "asset string, logical_date string, ingest_seq long"))
    result = fetch_and_ingest(requests, symbols, primary_service, fallback_service,
                              str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "rejects"))
    got = {r.asset: (r.usd, r.source, r.date) for r in result.appended.collect()}
    day = dt.datetime(2026, 6, 30)
    assert got == {"ok": (10.5, "primary", day), "zero": (0.0, "primary", day),
                   "limited": (11.25, "fallback", day), "down": (11.25, "fallback", day),
                   "a b": (12.0, "fallback", day)}
    reasons = {(r.asset, r.logical_date): r.reason for r in result.rejects.collect()}
    assert reasons == {("html", "2026-06-30"): "fallback_failed", ("orphan", "2026-06-30"): "no_fallback",
                       ("ok", "2026-02-31"): "bad_date"}
    called = {r.symbol for r in spark.read.parquet(str(tmp_path / "landing" / "fallback")).collect()}
    assert called == {"LIM", "DWN", "HTM", "SP C"}


def test_jdbc_round_trip_and_pushdown(spark):
    # Derby, the in-process database used here, cannot store NaN or
    # infinities, so this table holds finite prices only.
    url = "jdbc:derby:memory:pricelake_test;create=true"
    rows = [(1.0, "a", dt.datetime(2025, 9, 1), "primary", 10), (2.0, "a", dt.datetime(2025, 8, 1), None, None),
            (3.5, "b", dt.datetime(2025, 9, 2, 5), "history", 30)]
    df = spark.createDataFrame(rows, RAW_PRICES)
    append_raw_jdbc(df, url, "RAW_PRICES")
    append_raw_jdbc(df, url, "RAW_PRICES", max_connections=1)
    lo, hi = ingest_seq_bounds(spark, url, "RAW_PRICES")
    assert (lo, hi) == (10, 30)
    back = read_raw_jdbc(spark, url, "RAW_PRICES", lower_seq=lo, upper_seq=hi, num_partitions=3)
    assert back.schema == RAW_PRICES
    assert back.rdd.getNumPartitions() == 3
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect() * 2))
    since = series.filter_since(back)
    plan = since._jdf.queryExecution().executedPlan().toString()
    assert "GREATERTHANOREQUAL(DATE,2025-09-01" in plan.upper()
    assert since.count() == 4
    assert back.where(F.col("ingest_seq").isNull()).count() == 2


def test_http_caller_turns_failures_into_rows(tmp_path):
    from pricelake.sources.quotes import HttpCaller

    page = tmp_path / "quote.json"
    page.write_text('{"market_data": {"current_price": {"usd": 1.5}}}')
    caller = HttpCaller(timeout=1.0, token_env="PRICELAKE_TEST_TOKEN_UNSET")
    status, body, error = caller(page.as_uri())
    assert json.loads(body)["market_data"]["current_price"]["usd"] == 1.5 and error is None
    status, body, error = caller("unknown-scheme://nowhere/quote")
    assert status is None and body is None and "URLError" in error
