"""Dedup, cutoff and rolling statistics on small series built here."""

import datetime as dt
import math
import random

import pytest

from pricelake.operators import series
from pricelake.schemas import RAW_PRICES

D0 = dt.datetime(2025, 10, 1)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def by_key(df):
    return {(r.asset, r.date): r for r in df.collect()}


def test_four_day_series(spark):
    prices = [1.352, 1.312542463, 21414.124, 1243.0]
    rows = [(p, "bitcoin", dt.datetime(2025, 10, 23 + i), "primary", i) for i, p in enumerate(prices)]
    out = sorted(series.fact_rows(raw(spark, rows)).collect(), key=lambda r: r.date)
    assert [r.max_4week for r in out] == [1.352, 1.352, 21414.124, 21414.124]
    assert [r.min_4week for r in out] == [1.352, 1.312542463, 1.312542463, 1.312542463]
    expected_mean = [1.352, 1.3322712315, 7138.9295141543, 5664.9471356158]
    assert all(math.isclose(r.mean_4week, m, rel_tol=1e-9) for r, m in zip(out, expected_mean))


@pytest.mark.parametrize("step_days", [1, 7])
def test_window_eviction_and_order(spark, step_days):
    rows = []
    for i in range(1, 31):
        day = D0 + dt.timedelta(days=step_days * (i - 1))
        rows.append((float(i), "up", day, "primary", i))
        rows.append((float(31 - i), "down", day, "primary", i))
    random.Random(7).shuffle(rows)
    out = by_key(series.fact_rows(raw(spark, rows).repartition(5)))

    def at(asset, i):
        return out[(asset, D0 + dt.timedelta(days=step_days * (i - 1)))]

    assert (at("up", 1).mean_4week, at("up", 1).max_4week, at("up", 1).min_4week) == (1.0, 1.0, 1.0)
    assert (at("up", 28).mean_4week, at("up", 28).max_4week, at("up", 28).min_4week) == (14.5, 28.0, 1.0)
    assert (at("up", 30).mean_4week, at("up", 30).max_4week, at("up", 30).min_4week) == (16.5, 30.0, 3.0)
    assert (at("down", 1).mean_4week, at("down", 28).mean_4week) == (30.0, 16.5)
    assert (at("down", 30).max_4week, at("down", 30).min_4week) == (28.0, 1.0)


def test_cutoff_applies_before_window(spark):
    rows = [(float(i), "up", D0 + dt.timedelta(days=i - 1), "primary", i) for i in range(1, 31)]
    cutoff = D0 + dt.timedelta(days=28)
    out = sorted(series.fact_rows(raw(spark, rows), cutoff=cutoff).collect(), key=lambda r: r.date)
    assert [r.mean_4week for r in out] == [29.0, 29.5]


def test_dedup_first_and_last(spark):
    rows = [(30.0, "a", D0, "primary", 2), (20.0, "a", D0, "primary", 1), (10.0, "a", D0, "primary", 3)]
    assert series.dedup_daily(raw(spark, rows)).first().usd == 20.0
    assert series.dedup_daily(raw(spark, rows), keep="last").first().usd == 10.0


def test_dedup_null_sequence_and_nan_order(spark):
    rows = [
        (5.0, "a", D0, None, None), (3.0, "a", D0, "primary", 7),
        (float("nan"), "b", D0, "primary", 1), (float("inf"), "b", D0, "primary", 1),
        (None, "c", D0, "primary", 1), (1.0, "c", D0, "primary", 1),
    ]
    first = by_key(series.dedup_daily(raw(spark, rows)))
    last = by_key(series.dedup_daily(raw(spark, rows), keep="last"))
    assert first[("a", D0)].usd == 5.0 and last[("a", D0)].usd == 3.0
    assert first[("b", D0)].usd == float("inf") and math.isnan(last[("b", D0)].usd)
    assert first[("c", D0)].usd is None and last[("c", D0)].usd == 1.0


def test_dedup_is_idempotent_and_order_free(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(1, 5)), rng.choice(["a", "b", "A", "a "]),
             D0 + dt.timedelta(days=rng.randint(0, 4)), rng.choice(["primary", None]),
             rng.choice([None, 1, 2, 3])) for _ in range(300)]
    df = raw(spark, rows)
    once = series.dedup_daily(df)
    twice = series.dedup_daily(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    shuffled = raw(spark, list(reversed(rows))).repartition(7)
    assert sorted(map(repr, series.dedup_daily(shuffled).collect())) == sorted(map(repr, once.collect()))


def test_non_finite_prices_take_a_slot(spark):
    prices = [None, 2.0, float("nan"), float("inf"), 4.0]
    rows = [(p, "x", D0 + dt.timedelta(days=i), "primary", i) for i, p in enumerate(prices)]
    rows.append((9.0, None, D0, "primary", 9))
    rows.append((9.0, "x", None, "primary", 9))
    out = sorted(series.fact_rows(raw(spark, rows)).collect(), key=lambda r: r.date)
    assert len(out) == 5
    assert [r.mean_4week for r in out] == [None, 2.0, 2.0, 2.0, 3.0]
    assert [r.max_4week for r in out] == [None, 2.0, 2.0, 2.0, 4.0]
    assert [r.min_4week for r in out] == [None, 2.0, 2.0, 2.0, 2.0]


def test_window_is_rows_not_days(spark):
    rows = [(float(i), "a", D0 + dt.timedelta(days=3 * i), "primary", i) for i in range(40)]
    out = sorted(series.fact_rows(raw(spark, rows), window_rows=3).collect(), key=lambda r: r.date)
    assert out[-1].min_4week == 37.0


def test_metrics_join_equals_fused_plan(spark):
    rng = random.Random(5)
    rows = [(rng.uniform(1, 100), rng.choice("abc"), D0 + dt.timedelta(days=rng.randint(0, 60)),
             "primary", rng.randint(0, 5)) for _ in range(400)]
    kept = series.kept_rows(raw(spark, rows))
    joined = series.metrics_join(series.rolling_stat(kept, "min"), series.rolling_stat(kept, "mean"),
                                 series.rolling_stat(kept, "max"), kept)
    fused = series.fact_rows(raw(spark, rows))
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, fused.collect()))


def test_fact_laws(spark):
    rng = random.Random(11)
    rows = [(rng.choice([rng.uniform(0, 1000), -5.0, 0.0]), rng.choice("abcd"),
             D0 + dt.timedelta(days=rng.randint(0, 90)), "primary", rng.randint(0, 9)) for _ in range(800)]
    out = series.fact_rows(raw(spark, rows)).collect()
    assert len({(r.asset, r.date) for r in out}) == len(out)
    for r in out:
        assert r.min_4week <= r.mean_4week * (1 + 1e-12) + 1e-9
        assert r.mean_4week <= r.max_4week * (1 + 1e-12) + 1e-9


def test_calendar_frame_shrinks_with_gaps(spark):
    rows = [(float(i), "a", D0 + dt.timedelta(days=7 * i), "primary", i) for i in range(10)]
    out = sorted(series.calendar_fact_rows(series.kept_rows(raw(spark, rows))).collect(),
                 key=lambda r: r.date)
    assert out[-1].min_4week == 6.0 and out[-1].mean_4week == 7.5


def test_sort_series_positions(spark):
    rows = [(float(i), "a", D0 + dt.timedelta(days=i), "primary", i) for i in (5, 1, 3)]
    out = series.sort_series(series.kept_rows(raw(spark, rows))).orderBy("pos").collect()
    assert [(r.pos, r.usd) for r in out] == [(1, 1.0), (2, 3.0), (3, 5.0)]


def test_preview_head_order(spark):
    rows = [(1.0, "b", D0, "x", 1), (2.0, None, D0, "x", 1), (3.0, "a", None, "x", 1),
            (float("nan"), "a", D0, "x", 1), (4.0, "a", D0, "x", 1), (5.0, "a", D0, "x", None)]
    out = series.preview_head(raw(spark, rows)).collect()
    assert [r.usd for r in out][:4] == [2.0, 3.0, 5.0, 4.0]
    assert math.isnan(out[4].usd)


def test_fact_plan_pushes_cutoff_and_avoids_joins_and_python(spark, tmp_path):
    rows = [(1.0, "a", D0, "primary", 1)]
    raw(spark, rows).write.parquet(str(tmp_path / "raw"))
    df = series.fact_rows(spark.read.schema(RAW_PRICES).parquet(str(tmp_path / "raw")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [GreaterThanOrEqual(date,2025-09-01T00:00)" in plan or \
        "GreaterThanOrEqual(date" in plan
    assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 2


def test_filters(spark):
    rows = [(1.0, "quixa", D0, "p", 1), (1.0, "QUIXA", D0, "p", 1), (1.0, "quixa ", D0, "p", 1),
            (1.0, None, D0, "p", 1), (2.0, "quixa", dt.datetime(2025, 9, 1), "p", 1),
            (3.0, "quixa", dt.datetime(2025, 8, 31, 23, 59), "p", 1), (4.0, "quixa", None, "p", 1)]
    df = raw(spark, rows)
    assert series.filter_asset(df, "quixa").count() == 4
    assert sorted(r.usd for r in series.filter_since(df).collect()) == [1.0, 1.0, 1.0, 1.0, 2.0]
    assert series.distinct_assets(df).count() == 3


def test_calendar_frame_ends_at_the_row_itself(spark):
    at = dt.datetime(2025, 10, 1, 12)
    rows = [(1.0, "a", at, "p", 1), (5.0, "a", at + dt.timedelta(milliseconds=500), "p", 1),
            (9.0, "a", at + dt.timedelta(days=27, microseconds=1), "p", 1)]
    out = sorted(series.calendar_fact_rows(series.kept_rows(raw(spark, rows))).collect(), key=lambda r: r.date)
    assert [(r.min_4week, r.max_4week) for r in out] == [(1.0, 1.0), (1.0, 5.0), (5.0, 9.0)]
