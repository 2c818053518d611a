"""Jobs without a SQL statement, checked against plain-Python computations."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from urllib.parse import quote

import pytest

from pricelake import jobs
from spark_support import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_price_half_even_on_shortest_text(spark, scale):
    rows = jobs.round_price(spark, data_dir(scale)).collect()
    assert rows
    for r in rows:
        if math.isnan(r.usd) or math.isinf(r.usd):
            assert r.usd_2dp == r.usd or (math.isnan(r.usd) and math.isnan(r.usd_2dp))
            continue
        expected = float(Decimal(repr(r.usd)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert r.usd_2dp == expected, r


def test_build_request_url_encoding(spark):
    folder = data_dir("odd")
    symbols = {r.asset: r.symbol for r in jobs._symbols(spark, folder).collect()}
    for r in jobs.build_request_url(spark, folder).collect():
        day = r.run_date.strftime("%d-%m-%Y")
        assert r.primary_url == (f"https://primary.example/api/v3/coins/{quote(r.asset, safe='-_.~')}"
                                 f"/history?date={day}&localization=false")
        sym = symbols.get(r.asset)
        assert r.fallback_url == (None if sym is None else
                                  f"https://fallback.example/v1/getData?symbol={quote(sym, safe='-_.~')}")


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spot_price_brute_force(spark, scale):
    folder = data_dir(scale)
    best = {}
    for r in jobs._responses(spark, folder).collect():
        if r.source != "primary" or r.status != 200 or r.logical_date is None:
            continue
        parts = r.logical_date.split("-")
        try:
            valid = len(parts) == 3 and len(parts[0]) == 4
            day = dt.date(int(parts[0]), int(parts[1]), int(parts[2])) if valid else None
        except ValueError:
            day = None
        if day != dt.date(2026, 6, 30):
            continue
        try:
            body = json.loads(r.body, parse_float=str, parse_int=str)
            text = body["market_data"]["current_price"]["usd"]
        except (TypeError, ValueError, KeyError):
            continue
        price = _number(text) if isinstance(text, str) and text.strip().lower().lstrip("+-") not in (
            "nan", "infinity", "inf") else None
        if price is None or not math.isfinite(price):
            continue
        key = (r.ingest_seq, -r.response_id)
        if r.asset not in best or key > best[r.asset][0]:
            best[r.asset] = (key, price)
    expected = {a: float(Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
                for a, (_, p) in best.items()}
    got = {r.asset: r.usd for r in jobs.spot_price(spark, folder).collect()}
    assert got == expected and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    prices = defaultdict(list)
    for r in jobs._raw(spark, folder).select("asset", "usd").collect():
        if r.asset is not None and r.usd is not None and math.isfinite(r.usd):
            prices[r.asset].append(r.usd)
    out = jobs.approx_price_quantiles(spark, folder).collect()
    assert {r.asset for r in out} == set(prices)
    for r in out:
        vals = sorted(prices[r.asset])
        n = len(vals)
        assert r.n_prices == n and r.p05 <= r.p50 <= r.p95
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_assets_within_ten_percent(spark, scale):
    folder = data_dir(scale)
    exact, rows = defaultdict(set), defaultdict(int)
    for r in jobs._raw(spark, folder).select("asset", "date").collect():
        if r.date is None:
            continue
        rows[r.date.date()] += 1
        if r.asset is not None:
            exact[r.date.date()].add(r.asset)
    out = jobs.approx_distinct_assets(spark, folder).collect()
    assert {r.day for r in out} == set(rows)
    for r in out:
        assert r.n_rows == rows[r.day]
        assert abs(r.approx_assets - len(exact[r.day])) <= 0.1 * len(exact[r.day])
