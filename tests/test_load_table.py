"""Compaction of appended loads: no row lost, repeated or changed, few files left."""

import datetime as dt

import pytest

from compare import diff
from pricelake.schemas import RAW_PRICES
from pricelake.sinks import load_table


def batch(spark, number, rows=3):
    at = dt.datetime(2026, 1, 1) + dt.timedelta(days=number)
    return spark.createDataFrame([(float("nan") if k == 1 else 1.5, "a", at, None, number) for k in range(rows)], RAW_PRICES)


def test_compaction_beside_appends(spark, tmp_path, monkeypatch):
    load_table.create_load_table(spark, "loads_test", str(tmp_path))
    assert load_table.read_load_table(spark, "loads_test").count() == 0
    expected = []

    def append(number):
        load_table.append_load(batch(spark, number), "loads_test")
        expected.extend(batch(spark, number).collect())
        assert diff(load_table.read_load_table(spark, "loads_test").collect(), expected) is None

    for number in range(4):
        append(number)
    for run in range(4):  # appends before, during and after each compaction
        old_inbox = list(load_table.current_folders(spark, "loads_test"))[-1]
        folders = load_table.merge_loads(spark, "loads_test")
        append(10 * run + 10)
        late = batch(spark, 99 + run)  # began before the compaction
        late.write.parquet(f"{old_inbox}/load=l-late{run}")
        expected.extend(late.collect())
        load_table.publish_merged(spark, "loads_test", folders)
        append(10 * run + 11)
    load_table.compact_loads(spark, "loads_test")
    load_table.compact_loads(spark, "loads_test")
    assert diff(load_table.read_load_table(spark, "loads_test").collect(), expected) is None
    folders = load_table.current_folders(spark, "loads_test")
    assert len(load_table.stored_loads(spark, folders)) == 1 and len(folders) <= 5

    with monkeypatch.context() as broken:
        broken.setattr(load_table, "stored_loads", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_table.compact_loads(spark, "loads_test")
    append(200)


def test_large_loads_stay_apart(spark, tmp_path):
    load_table.create_load_table(spark, "tiers_test", str(tmp_path))
    load_table.append_load(batch(spark, 0, 20_000).selectExpr("rand(1) AS usd", "asset", "date", "source", "ingest_seq"), "tiers_test")
    for number in range(6):
        load_table.append_load(batch(spark, number), "tiers_test")
    for _ in range(2):
        load_table.compact_loads(spark, "tiers_test", small_bytes=10_000)
        small, large = (size for _, _, size in load_table.stored_loads(spark, load_table.current_folders(spark, "tiers_test")))
        assert small < large / 2
    assert load_table.read_load_table(spark, "tiers_test").count() == 20_018
