"""Incremental merge, point-in-time replay and batch-by-batch fact refresh."""

import datetime as dt
import math
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import diff
from pricelake import jobs
from pricelake.operators import series
from pricelake.plans import fact_build, merge, replay
from pricelake.schemas import RAW_PRICES
from pricelake.sinks import fact_table
from pricelake.streaming.fact_refresh import FactRefresh
from spark_support import data_dir

SPLITS = [1767225600000000, 1777593600000000, 1780000000000000]


@pytest.mark.parametrize("split", SPLITS)
def test_merge_equals_rebuild(spark, tmp_path, split):
    raw = jobs._raw(spark, data_dir("odd"))
    seq = F.col("ingest_seq")
    name = f"merge_test_{split}"
    fact_build.build_fact_table(spark, raw.where(seq.isNull() | (seq <= split)), name, str(tmp_path))
    before = fact_table.current_location(spark, name)
    merged = merge.merge_rows(spark, name, raw.where(seq > split))
    assert fact_table.current_location(spark, name) == before
    assert diff(merged.collect(), series.fact_rows(raw).collect()) is None


def test_merge_writes_only_changed_months_and_publishes_at_once(spark, tmp_path, monkeypatch):
    def rows(*days):
        return spark.createDataFrame([(float(d.day), "a", d, "primary", n) for n, d in days], RAW_PRICES)

    start = dt.datetime(2025, 10, 1)
    old = rows(*[(1, start + dt.timedelta(days=n)) for n in range(100) if n != 40])
    late = rows((2, start + dt.timedelta(days=40)))
    fact_build.build_fact_table(spark, old, "merge_months_test", str(tmp_path))
    before = fact_table.read_fact(spark, "merge_months_test").collect()
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(fact_table, "point_view", fail)
        with pytest.raises(OSError):
            merge.merge_rows(spark, "merge_months_test", late)
    assert diff(fact_table.read_fact(spark, "merge_months_test").collect(), before) is None

    merged = merge.merge_rows(spark, "merge_months_test", late)
    assert diff(merged.collect(), series.fact_rows(old.union(late)).collect()) is None
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    *_, added = fact_table.current_parts(spark, "merge_months_test")
    assert {p.name for p in (tmp_path / added.rsplit("/", 1)[-1]).glob("month=*")} == {
        "month=0000-00", "month=2025-11", "month=2025-12"}
    again = merge.merge_rows(spark, "merge_months_test", rows((3, dt.datetime(2025, 9, 30))))
    early = rows((3, dt.datetime(2025, 9, 30)))
    assert diff(again.collect(), series.fact_rows(old.union(late).union(early)).collect()) is None


def test_keep_last_merge_equals_rebuild(spark, tmp_path):
    raw = jobs._raw(spark, data_dir("odd"))
    seq = F.col("ingest_seq")
    split = SPLITS[1]
    fact_build.build_fact_table(spark, raw.where(seq.isNull() | (seq <= split)), "merge_last_test",
                                str(tmp_path), keep="last")
    merged = merge.merge_rows(spark, "merge_last_test", raw.where(seq > split), keep="last")
    assert diff(merged.collect(), series.fact_rows(raw, keep="last").collect()) is None


def test_replay_equals_rebuild_per_day(spark):
    raw = jobs._raw(spark, data_dir("odd"))
    days = [dt.date(2025, 10, 20), dt.date(2026, 1, 15), dt.date(2026, 3, 3), dt.date(2026, 5, 31)]
    out = replay.asof_fact_replay(raw, days[0], days[-1]).where(F.col("run_day").isin(days)).collect()
    expected = []
    for d in days:
        limit = int((dt.datetime.combine(d, dt.time()) + dt.timedelta(days=2)
                     - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
        visible = raw.where(F.col("ingest_seq").isNull() | (F.col("ingest_seq") < limit))
        rows = series.fact_rows(visible).where(F.col("date") == F.lit(str(d)).cast("timestamp_ntz"))
        expected += [(d, r.asset, r.usd, r.mean_4week, r.max_4week, r.min_4week) for r in rows.collect()]
    assert len(expected) > 0
    assert diff(out, expected) is None


def test_refresh_handles_late_rows(spark, tmp_path):
    def day(n):
        return dt.datetime(2025, 10, n)

    first = spark.createDataFrame([(10.0, "a", day(1), "primary", 1), (40.0, "a", day(3), "primary", 3),
                                   (5.0, "b", day(1), "primary", 1)], RAW_PRICES)
    late = spark.createDataFrame([(10.0, "a", day(2), "primary", 9)], RAW_PRICES)
    writer = FactRefresh("refresh_test", str(tmp_path / "fact"))
    writer(first, 0)
    means = {r.date: r.mean_4week for r in fact_table.read_fact(spark, "refresh_test").collect() if r.asset == "a"}
    assert means == {day(1): 10.0, day(3): 25.0}
    spark.sql("DROP VIEW refresh_test")  # as a new process would find it with an in-memory catalog
    for _ in range(2):
        FactRefresh("refresh_test", str(tmp_path / "fact"))(late, 1)
    rows = fact_table.read_fact(spark, "refresh_test").collect()
    assert {r.date: r.mean_4week for r in rows if r.asset == "a"} == {day(1): 10.0, day(2): 10.0, day(3): 20.0}
    assert [r.usd for r in rows if r.asset == "b"] == [5.0]


def test_refresh_keeps_every_row_when_the_clock_was_set_back(spark, tmp_path, monkeypatch):
    def batch(asset, day, price=1.0):
        return spark.createDataFrame([(price, asset, dt.datetime(2025, 10, day), "primary", day)], RAW_PRICES)

    batches, now = [batch("a", 1), batch("b", 2), batch("c", 3), batch("b", 4, 3.0)], 1_800_000_000.0
    for number, rows in enumerate(batches):
        monkeypatch.setattr("pricelake.sinks.monthly.time.time", lambda: now - 60 * number)
        spark.sql("DROP VIEW IF EXISTS clock_test")
        FactRefresh("clock_test", str(tmp_path / "fact"))(rows, number)  # each batch in a new process
    everything = reduce(DataFrame.union, batches)
    assert diff(fact_table.read_fact(spark, "clock_test").collect(), series.fact_rows(everything).collect()) is None


def test_merge_reads_only_months_in_reach(spark, tmp_path, monkeypatch):
    start = dt.datetime(2025, 9, 1)
    daily = [(float(n), "daily", start + dt.timedelta(days=n), "primary", n) for n in range(280)]
    weekly = [(float(n), "weekly", start + dt.timedelta(days=7 * n), "primary", n) for n in range(39)]
    young = [(float(n), "young", start + dt.timedelta(days=n), "primary", n) for n in range(270, 280)]
    stored = spark.createDataFrame(daily + weekly + young, RAW_PRICES)
    fact_build.build_fact_table(spark, stored, "reach_test", str(tmp_path))
    read, reads = fact_table.read_parts, []

    def note(session, parts, where=None):
        rows = read(session, parts, where)
        reads.append({r.month for r in fact_table.with_month(rows).select("month").distinct().collect()})
        return rows

    monkeypatch.setattr(fact_table, "read_parts", note)
    for asset, months in (("daily", {"2026-05", "2026-06"}), ("young", {"2026-05", "2026-06"}), ("weekly", None), ("new", None)):
        reads.clear()
        late = spark.createDataFrame([(9.0, asset, dt.datetime(2026, 6, 8), "primary", 999)], RAW_PRICES)
        merged = merge.merge_rows(spark, "reach_test", late)
        stored = stored.union(late)
        assert diff(merged.collect(), series.fact_rows(stored).collect()) is None
        assert set().union(*reads) == months if months else len(set().union(*reads)) == 10


def test_replay_keeps_nan_and_null_prices_apart(spark):
    def day(n):
        return dt.datetime(2025, 11, n)

    rows = [(float("nan"), "a", day(1), "p", 1), (None, "a", day(2), "p", 1), (3.0, "a", day(3), "p", 1),
            (float("inf"), "a", day(4), "p", None), (9.0, "a", day(5), "p", 1_900_000_000_000_000)]
    out = replay.asof_fact_replay(spark.createDataFrame(rows, RAW_PRICES), "2025-11-01", "2025-11-06")
    got = [(r.run_day.day, r.usd, r.mean_4week) for r in out.orderBy("run_day").collect()]
    assert math.isnan(got[0][1]) and got[0][2] is None
    assert got[1:] == [(2, None, None), (3, 3.0, 3.0), (4, float("inf"), 3.0)]


def test_replay_chunks_do_not_change_results(spark, monkeypatch):
    raw = jobs._raw(spark, data_dir("odd"))
    whole = replay.asof_fact_replay(raw, "2026-01-01", "2026-02-15").collect()
    monkeypatch.setattr(replay, "TARGET_CHUNK", 3)
    chunked = replay.asof_fact_replay(raw, "2026-01-01", "2026-02-15").collect()
    assert len(whole) > 0 and diff(whole, chunked) is None


@pytest.mark.parametrize("keep", ["first", "last"])
def test_merge_takes_rows_in_any_load_order(spark, tmp_path, monkeypatch, keep):
    raw = jobs._raw(spark, data_dir("odd"))
    seq, name = F.col("ingest_seq"), f"merge_order_test_{keep}"
    monkeypatch.setattr(merge, "MAX_PARTS", 2)
    fact_build.build_fact_table(spark, raw.where(seq > SPLITS[1]), name, str(tmp_path), keep=keep)
    for later in (raw.where(seq <= SPLITS[0]), raw.where(seq.isNull() | (seq > SPLITS[0])), raw):
        merged = merge.merge_rows(spark, name, later, keep=keep)
        assert len(fact_table.current_parts(spark, name)) <= 2
    assert diff(merged.collect(), series.fact_rows(raw, keep=keep).collect()) is None


def test_stored_parts_name_what_the_view_reads(spark, tmp_path):
    raw = jobs._raw(spark, data_dir("odd"))
    seq = F.col("ingest_seq")
    fact_build.build_fact_table(spark, raw.where(seq <= SPLITS[0]), "parts_test", str(tmp_path))
    for later in (raw.where(seq > SPLITS[1]), raw):
        merge.merge_rows(spark, "parts_test", later)
    (tmp_path / "v-9999999999999-aa" / "month=2026-01").mkdir(parents=True)
    (tmp_path / "v-9999999999999-aa" / "month=2026-01" / "part.parquet").write_bytes(b"made up: a build that was cut off")
    assert fact_table.stored_parts(spark, str(tmp_path)) == fact_table.current_parts(spark, "parts_test")
