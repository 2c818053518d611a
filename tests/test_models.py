"""Forecast and outlier models against brute-force answers on built series."""

import datetime as dt
import math

import numpy as np

from pricelake.operators import models, series
from pricelake.schemas import RAW_PRICES

D0 = dt.datetime(2025, 10, 1)


def test_forecast_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    days = np.sort(rng.choice(np.arange(60), size=40, replace=False))
    prices = 100 + 0.5 * days + rng.normal(0, 1, size=days.size)
    rows = [(float(p), "a", D0 + dt.timedelta(days=int(d)), "primary", int(d)) for d, p in zip(days, prices)]
    rows.append((float("nan"), "a", D0 + dt.timedelta(days=61), "primary", 99))
    fact = series.fact_rows(spark.createDataFrame(rows, RAW_PRICES))
    out = models.price_forecast(fact).first()
    x = days[-27:].astype(float)
    y = prices[-27:]
    slope, intercept = np.polyfit(x, y, 1)
    t_next = (D0 + dt.timedelta(days=61) - dt.datetime(1970, 1, 1)).days + 1
    t0 = (D0 - dt.datetime(1970, 1, 1)).days
    expected = intercept + slope * (t_next - t0)
    assert out.n_obs == 27
    assert math.isclose(out.forecast_usd, expected, rel_tol=1e-9)
    assert out.forecast_date == dt.date(2025, 12, 2)


def test_forecast_holdout_beats_nothing_on_trend(spark):
    rows = [(10.0 + 2 * i, "t", D0 + dt.timedelta(days=i), "primary", i) for i in range(30)]
    fact = series.fact_rows(spark.createDataFrame(rows[:-1], RAW_PRICES))
    out = models.price_forecast(fact).first()
    assert math.isclose(out.forecast_usd, rows[-1][0], rel_tol=1e-9)


def test_forecast_keeps_the_last_price_where_trends_mislead(spark):
    rng = np.random.default_rng(8)
    prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.03, 120)))
    prices[[30, 70]] *= 1000  # made-up unit slips
    rows = [(float(p), "w", D0 + dt.timedelta(days=i), "primary", i) for i, p in enumerate(prices)]
    fact = series.fact_rows(spark.createDataFrame(rows, RAW_PRICES))
    assert models.forecast_backtest(fact).first().skill >= -0.01
    assert models.price_forecast(fact).first().forecast_usd == prices[-1]


def test_outliers_flag_unit_slips_and_bad_quotes(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(60):
        p = float(50 * (1 + 0.01 * rng.normal()))
        rows.append((p, "a", D0 + dt.timedelta(days=i), "primary", i))
    rows.append((rows[20][0] * 1000, "a", D0 + dt.timedelta(days=20), "fallback", 500))
    rows.append((rows[30][0] * 3.0, "a", D0 + dt.timedelta(days=30), "fallback", 501))
    rows.append((0.0, "a", D0 + dt.timedelta(days=31), "fallback", 502))
    rows.append((float("nan"), "a", D0 + dt.timedelta(days=32), "fallback", 503))
    out = models.price_outliers(spark.createDataFrame(rows, RAW_PRICES)).collect()
    flags = {r.ingest_seq: r.flag for r in out}
    assert flags == {500: "unit_slip", 501: "bad_quote", 502: "non_positive_price", 503: "non_finite_price"}


def test_backtest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    days = np.sort(rng.choice(np.arange(80), size=50, replace=False))
    prices = 20 + 0.3 * days + rng.normal(0, 0.5, size=days.size)
    rows = [(float(p), "a", D0 + dt.timedelta(days=int(d)), "primary", int(d)) for d, p in zip(days, prices)]
    out = models.forecast_backtest(series.fact_rows(spark.createDataFrame(rows, RAW_PRICES))).first()
    errs_model, errs_naive, past_line, past_last = [], [], [], []
    for i in range(len(days) - 1):
        x, y = days[max(0, i - 27): i + 1].astype(float), prices[max(0, i - 27): i + 1]
        if len(x) >= 2:
            slope, intercept = np.polyfit(x, y, 1)
            f = max(intercept + slope * days[i + 1], 0.0)
        else:
            f = y[-1]
        trusted = len(past_line) >= models.TRUST_AFTER and sum(past_line) < models.TRUST_MARGIN * sum(past_last)
        past_line.append(min(abs(f - prices[i + 1]) / prices[i + 1], 1))
        past_last.append(min(abs(y[-1] - prices[i + 1]) / prices[i + 1], 1))
        errs_model.append(abs((f if trusted else y[-1]) - prices[i + 1]))
        errs_naive.append(abs(y[-1] - prices[i + 1]))
    assert out.n_forecasts == len(days) - 1
    assert math.isclose(out.mae_model, np.mean(errs_model), rel_tol=1e-6)
    assert math.isclose(out.mae_naive, np.mean(errs_naive), rel_tol=1e-9)
    assert out.skill > 0
