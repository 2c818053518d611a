"""Quote responses: price extraction, failover decisions, rejects and laws."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.functions.dates import format_request_date, parse_run_date
from pricelake.functions.prices import round_price
from pricelake.functions.urls import percent_encode
from pricelake.operators import history, responses
from pricelake.plans import ingest
from pricelake.schemas import FETCH_RESPONSES
from spark_support import data_dir

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def primary(price):
    return json.dumps({"market_data": {"current_price": {"usd": price}}})


def fallback(*prices):
    return json.dumps({"symbols": [{"last": p} for p in prices]})


def response_rows(spark, rows):
    # Made-up landed answers for the test.
    full = []
    for i, (asset, day, seq, source, status, body) in enumerate(rows):
        full.append((i + 1, asset, day, seq, source, None if source == "primary" else "SYM",
                     status, body, None if status == 200 else "failed", T0))
    return spark.createDataFrame(full, FETCH_RESPONSES)


def test_failover_cases(spark):
    rows = [
        ("a1", "2026-03-01", 1, "primary", 200, primary(10.5)),
        ("a2", "2026-03-01", 1, "primary", 200, primary(0)),
        ("a3", "2026-03-01", 1, "primary", 429, "rate limited"),
        ("a3", "2026-03-01", 1, "fallback", 200, fallback("11.25")),
        ("a4", "2026-03-01", 1, "primary", None, None),
        ("a4", "2026-03-01", 1, "fallback", 200, fallback(11.25, 99)),
        ("a5", "2026-03-01", 1, "primary", 200, "<html>busy</html>"),
        ("a5", "2026-03-01", 1, "fallback", 200, fallback("12")),
        ("a6", "2026-03-01", 1, "primary", 200, primary(None)),
        ("a6", "2026-03-01", 1, "fallback", 200, fallback("12")),
        ("a7", "2026-03-01", 1, "primary", 500, ""),
        ("a7", "2026-03-01", 1, "fallback", 200, json.dumps({"symbols": []})),
        ("a8", "2026-03-01", 1, "primary", 500, ""),
        ("a9", "2026-3-1", 1, "primary", 200, primary(" 7.5 ")),
        ("a10", "2026-02-31", 1, "primary", 200, primary(1.0)),
        ("a11", "2026-03-01", 1, "primary", 200, primary("NaN")),
        ("a11", "2026-03-01", 1, "fallback", 500, ""),
    ]
    decided = responses.decide_requests(response_rows(spark, rows))
    got = {r.asset: (r.usd, r.source) for r in responses.resolved_rows(decided).collect()}
    assert got == {"a1": (10.5, "primary"), "a2": (0.0, "primary"), "a3": (11.25, "fallback"),
                   "a4": (11.25, "fallback"), "a5": (12.0, "fallback"), "a6": (12.0, "fallback"),
                   "a9": (7.5, "primary")}
    dates = {r.asset: r.date for r in responses.resolved_rows(decided).collect()}
    assert set(dates.values()) == {dt.datetime(2026, 3, 1)}
    reasons = {r.asset: r.reason for r in responses.unresolved_requests(decided).collect()}
    assert reasons == {"a7": "fallback_failed", "a8": "no_fallback", "a10": "bad_date",
                       "a11": "fallback_failed"}


def test_fallback_refused_for_old_run_days(spark):
    rows = [("a", "2026-05-01", 1, "primary", 500, ""), ("a", "2026-05-01", 1, "fallback", 200, fallback(3)),
            ("b", "2026-06-02", 1, "primary", 500, ""), ("b", "2026-06-02", 1, "fallback", 200, fallback(4)),
            ("c", "2026-05-01", 1, "primary", 200, primary(5))]
    decided = responses.decide_requests(response_rows(spark, rows), fallback_since="2026-06-01")
    got = {r.asset: r.usd for r in responses.resolved_rows(decided).collect()}
    assert got == {"b": 4.0, "c": 5.0}
    reasons = {r.asset: r.reason for r in responses.unresolved_requests(decided).collect()}
    assert reasons == {"a": "fallback_refused"}


def test_spot_price_rounds_half_even(spark):
    rows = [("bitcoin", "2026-06-30", 1, "primary", 200, primary(1.54563)),
            ("bitcoin", "2026-06-30", 0, "primary", 200, primary(9.0)),
            ("eth", "2026-06-29", 1, "primary", 200, primary(2.0))]
    out = responses.spot_prices(response_rows(spark, rows), "2026-06-30").collect()
    assert [(r.asset, r.usd, r.date) for r in out] == [("bitcoin", 1.55, dt.datetime(2026, 6, 30))]


def test_round_price_ties(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.54563,), (float("nan"),), (float("-inf"),)], "usd double")
    out = [r[0] for r in df.select(round_price("usd")).collect()]
    assert out[:3] == [0.12, 2.68, 1.55] and math.isnan(out[3]) and out[4] == float("-inf")


def test_run_date_parsing(spark):
    texts = ["2026-3-1", "2026-03-01", "", "2026-02-31", "01-03-2026", " 2026-03-01", "2026-03-01 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(parse_run_date("t").alias("d"), format_request_date(parse_run_date("t")).alias("s")).collect()
    assert [r.d for r in out] == [dt.date(2026, 3, 1)] * 2 + [None] * 6
    assert out[0].s == "01-03-2026"


def test_percent_encoding(spark):
    df = spark.createDataFrame([("a b~*+é/-_.",)], "s string")
    assert df.select(percent_encode("s")).first()[0] == "a%20b~%2A%2B%C3%A9%2F-_."


def _literal_prices(rows):
    out = {}
    for r in rows:
        try:
            d = json.loads(r.body, parse_float=str, parse_int=str)
        except (TypeError, ValueError):
            continue
        if not isinstance(d, dict):
            continue
        try:
            v = d["market_data"]["current_price"]["usd"] if r.source == "primary" else d["symbols"][0]["last"]
        except (KeyError, IndexError, TypeError):
            continue
        if v is not None and not isinstance(v, (dict, list, bool)):
            out[r.response_id] = v
    return out


def test_cast_price_keeps_text_as_written(spark):
    folder = data_dir("odd")
    got = {r.response_id: r.price_text for r in jobs.cast_price(spark, folder).collect()}
    rows = jobs._responses(spark, folder).dropDuplicates(["response_id"]).collect()
    assert got == _literal_prices(rows)


def test_cast_price_special_values(spark):
    # Made-up price texts for the test, including deliberately malformed ones.
    texts = [" 1.5 ", "1.5d", "inf", "-Infinity", "NaN", "+nan", "0x1p3", "1e-3", "1,5", ""]
    bodies = [(i, "a", "2026-03-01", 1, "primary", None, 200, primary(t), None, T0) for i, t in enumerate(texts)]
    out = {r.price_text: r.usd for r in responses.cast_prices(spark.createDataFrame(bodies, FETCH_RESPONSES)).collect()}
    assert out[" 1.5 "] == 1.5 and out["1e-3"] == 0.001 and out["-Infinity"] == float("-inf")
    assert math.isnan(out["NaN"]) and math.isnan(out["+nan"])
    assert out["1.5d"] is None and out["inf"] is None and out["0x1p3"] is None and out["1,5"] is None


def test_ingest_laws(spark, tmp_path):
    folder = data_dir("odd")
    resp = jobs._responses(spark, folder)
    decided = responses.decide_requests(resp)
    resolved = {(r.asset, r.date, r.ingest_seq) for r in responses.resolved_rows(decided).collect()}
    rejects = {(r.asset, r.logical_date, r.ingest_seq) for r in responses.unresolved_requests(decided).collect()}
    requests = resp.select("asset", "logical_date", "ingest_seq").distinct().count()
    assert len(resolved) + len(rejects) == requests
    result = ingest.ingest_responses(resp, str(tmp_path / "raw"), str(tmp_path / "rej"))
    assert result.appended.count() == len(resolved) and result.rejects.count() == len(rejects)
    refused = responses.resolved_rows(responses.decide_requests(resp, fallback_since="2026-06-01"))
    stale = responses.resolved_rows(decided).where(
        (F.col("source") == "fallback") & (F.col("date") < F.lit("2026-06-01").cast("timestamp_ntz")))
    assert sorted(map(repr, refused.collect())) == sorted(
        map(repr, responses.resolved_rows(decided).subtract(stale).collect()))


def test_only_one_whole_json_object_is_a_body(spark):
    good = '{"market_data": {"current_price": {"usd": 1.5}}}'
    bodies = [good, f" {good}\n", good + " trailing", good + "," + good, good.replace('"', "'"), "[]", "", None, "<html>"]
    rows = [(i, "a", "2026-03-01", 1, "primary", None, 200, b, None, None) for i, b in enumerate(bodies)]
    priced = responses.with_prices(spark.createDataFrame(rows, FETCH_RESPONSES))
    assert sorted(r.response_id for r in priced.where("usable").collect()) == [0, 1]


def test_cast_price_takes_numbers_and_texts_only(spark):
    values = ["1.50", '"2.5"', "true", '{"x": 1}', "[1]", "null", '"abc"']
    rows = [(i, "a", "2026-03-01", 1, "primary", None, 200, '{"market_data": {"current_price": {"usd": %s}}}' % v, None, None)
            for i, v in enumerate(values)]
    found = {r.response_id: (r.price_text, r.usd) for r in responses.cast_prices(spark.createDataFrame(rows, FETCH_RESPONSES)).collect()}
    assert found == {0: ("1.50", 1.5), 1: ("2.5", 2.5), 6: ("abc", None)}


def test_patterns_refuse_a_final_line_break(spark):
    frame = spark.createDataFrame([("2026-3-1", "a-usd-max.csv"), ("2026-03-01\n", "a-usd-max.csv\n")], "day string, file string")
    found = frame.select(parse_run_date("day").isNotNull(), history.tag_asset("file")).collect()
    assert [tuple(r) for r in found] == [(True, "a"), (False, None)]
