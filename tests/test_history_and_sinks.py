"""History files, backfill planning, raw appends and fact publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from pricelake import jobs
from pricelake.operators import backfill, history, quality, series
from pricelake.plans import ingest
from pricelake.plans.bootstrap import bootstrap
from pricelake.schemas import RAW_PRICES
from pricelake.sinks import fact_table, raw_table
from pricelake.sources import history_csv
from spark_support import data_dir

# Made-up history files for the test.
BITCOIN_CSV = """snapped_at,price,market_cap,total_volume
2022-12-31 00:00:00 UTC,100.0,1000.0,10.0
2023-01-01 00:00:00 UTC,101.5,,11.0
2023-01-02 23:30:00-03:00,102.25,1020.0,12.0
"""
USD_COIN_CSV = """snapped_at,price,market_cap,total_volume
2023-02-03 00:00:00 UTC,1.0,500.0,5.0
2023-02-13 00:00:00 UTC,,500.0,5.0
"""


@pytest.fixture()
def history_folder(tmp_path):
    (tmp_path / "bitcoin-usd-max.csv").write_text(BITCOIN_CSV)
    (tmp_path / "usd-coin-usd-max.csv").write_text(USD_COIN_CSV)
    (tmp_path / "bitcoin-usd-max (1).csv").write_text(BITCOIN_CSV)
    (tmp_path / "notes.txt").write_text("not a history file\n")
    return str(tmp_path)


def test_history_scan_and_load(spark, history_folder):
    lines = history_csv.scan_history_csv(spark, history_folder)
    assert lines.count() == 5
    assets = spark.createDataFrame([("bitcoin",), ("usd-coin",), ("eth",)], "asset string")
    out = history.history_raw_rows(lines, assets).collect()
    got = sorted((r.usd, r.asset, r.date, r.source) for r in out if r.usd is not None)
    assert got == [(1.0, "usd-coin", dt.datetime(2023, 2, 3), "history"),
                   (101.5, "bitcoin", dt.datetime(2023, 1, 1), "history"),
                   (102.25, "bitcoin", dt.datetime(2023, 1, 3), "history")]
    assert [r.asset for r in out if r.usd is None] == ["usd-coin"]
    seq = {r.date: r.ingest_seq for r in out if r.asset == "bitcoin"}
    assert seq[dt.datetime(2023, 1, 3)] == 1672713000000000


def test_history_load_independent_of_session_zone(spark, history_folder):
    lines = history_csv.scan_history_csv(spark, history_folder)
    before = sorted(map(repr, history.history_raw_rows(lines).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(map(repr, history.history_raw_rows(lines).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_tag_asset_rules(spark):
    names = ["usd-coin-usd-max.csv", "abc-usd-usd-max.csv", "abc-usd-max (1).csv", "-usd-max.csv", "X-usd-max.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert [r[0] for r in df.select(history.tag_asset("file_name")).collect()] == \
        ["usd-coin", "abc-usd", None, None, "X"]


def test_backfill_requests(spark):
    assets = spark.createDataFrame([("a",), ("b",)], "asset string")
    loaded = spark.createDataFrame([(1.0, "a", dt.datetime(2026, 1, 2), "primary", 1),
                                    (1.0, "b", dt.datetime(2026, 1, 2, 5), "primary", 1)], RAW_PRICES)
    out = backfill.backfill_requests(assets, loaded, "2026-01-01", "2026-01-03").collect()
    assert len(out) == 5 and ("a", dt.date(2026, 1, 2)) not in {(r.asset, r.run_date) for r in out}
    assert backfill.backfill_requests(assets, loaded, "2026-01-04", "2026-01-03").count() == 0


def test_raw_append_and_recreate(spark, tmp_path):
    row = spark.createDataFrame([(123.23, "bitcoin", dt.datetime(2025, 10, 11), None, None)], RAW_PRICES)
    raw_table.recreate_raw_table(spark, "raw_append_test", str(tmp_path))
    raw_table.append_raw(row, "raw_append_test")
    assert raw_table.read_raw_table(spark, "raw_append_test").count() == 1
    raw_table.append_raw(row, "raw_append_test")
    assert raw_table.read_raw_table(spark, "raw_append_test").count() == 2
    raw_table.recreate_raw_table(spark, "raw_append_test", str(tmp_path))
    assert raw_table.read_raw_table(spark, "raw_append_test").count() == 0


def _fact_input(spark, prices):
    rows = [(p, "a", dt.datetime(2025, 10, 1) + dt.timedelta(days=i), "primary", i) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, RAW_PRICES)


def test_failed_build_keeps_previous_table(spark, tmp_path):
    root = str(tmp_path)
    fact_table.publish(spark, series.fact_rows(_fact_input(spark, [1.0, 2.0])), "fact_fail_test", root)
    broken = series.fact_rows(_fact_input(spark, [5.0])).withColumn(
        "usd", F.raise_error(F.lit("build failed")).cast("double"))
    with pytest.raises(Exception):
        fact_table.publish(spark, broken, "fact_fail_test", root)
    assert sorted(r.usd for r in fact_table.read_fact(spark, "fact_fail_test").collect()) == [1.0, 2.0]
    fact_table.publish(spark, series.fact_rows(_fact_input(spark, [7.0])), "fact_fail_test", root)
    fact_table.publish(spark, series.fact_rows(_fact_input(spark, [7.0])), "fact_fail_test", root)
    assert [r.usd for r in fact_table.read_fact(spark, "fact_fail_test").collect()] == [7.0]


def test_empty_fact_build_is_readable(spark, tmp_path):
    empty = series.fact_rows(_fact_input(spark, [1.0]).where(F.lit(False)))
    fact_table.publish(spark, empty, "fact_empty_test", str(tmp_path))
    assert fact_table.read_fact(spark, "fact_empty_test").count() == 0


def test_reconcile_fails_on_missing_keys(spark):
    from pricelake.operators import quality

    raw = _fact_input(spark, [1.0, 2.0, 3.0])
    fact = series.fact_rows(raw)
    assert quality.require_reconciled(quality.raw_fact_reconcile(raw, fact)).first().ok
    with pytest.raises(quality.ReconciliationError):
        quality.require_reconciled(quality.raw_fact_reconcile(raw, fact.limit(1)))


def test_failed_append_adds_no_rows(spark, tmp_path):
    raw_table.recreate_raw_table(spark, "raw_fail_test", str(tmp_path))
    good = _fact_input(spark, [1.0, 2.0])
    raw_table.append_raw(good, "raw_fail_test")
    bad = _fact_input(spark, [float(i) for i in range(50)]).repartition(4).withColumn(
        "usd", F.when(F.col("usd") == 37.0, F.raise_error(F.lit("bad row")).cast("double")).otherwise(F.col("usd")))
    with pytest.raises(Exception):
        raw_table.append_raw(bad, "raw_fail_test")
    assert sorted(r.usd for r in raw_table.read_raw_table(spark, "raw_fail_test").collect()) == [1.0, 2.0]


def test_redownload_diff(spark):
    from pricelake.schemas import HISTORY_ROWS

    rows = [("btc-usd-max.csv", 2, "2023-01-01 00:00:00 UTC", 1.0, None, None),
            ("btc-usd-max.csv", 3, "2023-01-02 00:00:00 UTC", 2.0, None, None),
            ("btc-usd-max.csv", 4, "2023-01-03 00:00:00 UTC", None, None, None),
            ("btc-usd-max (1).csv", 2, "2023-01-01 00:00:00 UTC", 1.0, None, None),
            ("btc-usd-max (1).csv", 3, "2023-01-02 00:00:00 UTC", 2.5, None, None),
            ("btc-usd-max (1).csv", 4, "2023-01-03 00:00:00 UTC", None, None, None),
            ("btc-usd-max (1).csv", 5, "2023-01-04 00:00:00 UTC", 4.0, None, None),
            ("btc-usd-max (1).csv", 6, "2023-01-04 00:00:00 UTC", 4.0, None, None),
            ("eth-usd-max.csv", 2, "2023-01-01 00:00:00 UTC", 9.0, None, None)]
    out = history.redownload_diff(spark.createDataFrame(rows, HISTORY_ROWS)).collect()
    got = sorted((r.asset, r.copy, r.snapped_at[:10], r.change) for r in out)
    assert got == [("btc", 1, "2023-01-02", "price_changed"), ("btc", 1, "2023-01-04", "only_redownload")]


def test_version_history_and_rollback(spark, tmp_path):
    root = str(tmp_path)
    first = series.fact_rows(_fact_input(spark, [1.0, 2.0, 3.0]))
    second = series.fact_rows(_fact_input(spark, [5.0]))
    fact_table.publish(spark, first, "fact_history_test", root)
    fact_table.publish(spark, second, "fact_history_test", root)
    versions = sorted(fact_table.list_versions(spark, "fact_history_test", root).collect(),
                      key=lambda r: r.version)
    assert [(r.rows, r.months, r.current) for r in versions] == [(3, 1, False), (1, 1, True)]
    fact_table.rollback(spark, "fact_history_test", root, versions[0].version)
    assert sorted(r.usd for r in fact_table.read_fact(spark, "fact_history_test").collect()) == [1.0, 2.0, 3.0]
    again = fact_table.list_versions(spark, "fact_history_test", root).collect()
    assert {r.version: r.current for r in again} == {versions[0].version: True, versions[1].version: False}


def test_redownload_diff_matches_lines_without_a_snapshot_time(spark):
    # made-up lines: one file and its second download, of which one price changed
    lines = [(name, n, at, price, None, None) for name, last in (("a-usd-max.csv", 3.0), ("a-usd-max (1).csv", 4.0))
             for n, at, price in ((2, None, 1.0), (3, "2025-01-01 00:00:00 UTC", 2.0), (4, "2025-01-02 00:00:00 UTC", last))]
    schema = "file_name string, line_no bigint, snapped_at string, price double, market_cap double, total_volume double"
    found = [tuple(r) for r in history.redownload_diff(spark.createDataFrame(lines, schema)).collect()]
    assert found == [("a", 1, "2025-01-02 00:00:00 UTC", 3.0, 4.0, "price_changed")]


def test_redownload_diff_compares_the_prices_of_a_snapshot_as_a_set(spark):
    at = [f"2025-01-0{n} 00:00:00 UTC" for n in range(1, 5)]  # made-up lines
    original = [(at[0], 1.0), (at[0], 2.0), (at[1], 1.0), (at[1], None), (at[2], 5.0), (at[2], 6.0), (at[3], float("nan"))]
    again = [(at[0], 2.0), (at[0], 1.0), (at[1], 1.0), (at[2], 7.0), (at[2], 8.0), (at[3], float("nan"))]
    lines = [(name, n, when, price) for name, rows in (("a-usd-max.csv", original), ("a-usd-max (2).csv", again))
             for n, (when, price) in enumerate(rows, 2)]
    found = history.redownload_diff(spark.createDataFrame(lines, "file_name string, line_no bigint, snapped_at string, price double"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 2, at[1], None, None, "price_changed"),
        ("a", 2, at[2], 5.0, 7.0, "price_changed"), ("a", 2, at[2], 6.0, 8.0, "price_changed")]


def test_quarantine_and_validated_table_make_up_the_input(spark, tmp_path):
    raw = jobs._raw(spark, data_dir("odd"))
    bad, clean = quality.write_quarantine(raw, str(tmp_path))
    assert bad.count() > 0 and bad.where("reason is null").count() == 0
    assert diff(bad.drop("reason").union(clean).collect(), raw.collect()) is None
    assert quality.split_quarantine(clean)[0].count() == 0


def test_repeated_bootstrap_leaves_the_same_tables(spark, tmp_path_factory, history_folder):
    root = str(tmp_path_factory.mktemp("bootstrap"))
    assets = spark.createDataFrame([("bitcoin",)], "asset string")
    responses = jobs._responses(spark, data_dir("odd"))
    counts = set()
    for _ in range(2):
        fact = bootstrap(spark, history_folder, assets, responses, "raw_boot_test", "fact_boot_test", root)
        location = spark.sql("DESCRIBE EXTENDED raw_boot_test").where("col_name = 'Location'").first().data_type
        rejects = spark.read.parquet(f"{root}/rejects/{location.rsplit('/', 1)[-1]}")
        counts.add((fact.count(), raw_table.read_raw_table(spark, "raw_boot_test").count(), rejects.count()))
    assert counts == {(fact.count(), ingest.ingested_rows(responses).count() + 2, jobs.unresolved_requests(spark, data_dir("odd")).count())}
