"""Repairs of raw tables: stale fallback prices, and dates with day and month exchanged."""

import datetime as dt
import json

from compare import diff
from pricelake.plans.repair import RAW_TABLE, exchange_day_and_month, repair_stale_prices, restore_dates
from pricelake.schemas import HISTORY_ROWS, RAW_PRICES

MICROS = 1_000_000
LONG_AFTER = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * MICROS


def test_stale_prices_are_replaced_where_the_service_has_one(spark, tmp_path):
    day = dt.datetime(2026, 1, 5)
    good = [(1.0, "kept", day, "fallback", int(day.timestamp()) * MICROS), (2.0, "a", day, "primary", LONG_AFTER),
            (3.0, None, day, "fallback", LONG_AFTER), (4.0, "a", None, "fallback", LONG_AFTER), (5.0, "a", day, "fallback", None)]
    stale = [(9.0, "a", day, "fallback", LONG_AFTER), (9.0, "a", day, "fallback", LONG_AFTER), (8.0, "a", day, "fallback", LONG_AFTER + 5)]
    unanswered = [(7.0, "b", day, "fallback", LONG_AFTER), (7.0, "c", day, "fallback", LONG_AFTER)]
    RAW_TABLE.publish(spark, spark.createDataFrame(good + stale + unanswered, RAW_PRICES), "stale_test", str(tmp_path / "raw"))

    def service(url):  # made-up answers: b is unknown, the call for c fails
        if "/c/" in url:
            raise OSError("no route")
        return (200, json.dumps({"market_data": {"current_price": {"usd": 6.5}}}), None) if "/a/" in url else (404, "", None)

    repaired = (6.5, "a", day, "primary", 777)
    for asked in ({"a", "b", "c"}, {"b", "c"}):
        table = repair_stale_prices(spark, "stale_test", str(tmp_path / "raw"), service, str(tmp_path / "landed"), 777)
        assert {r.asset for r in spark.read.parquet(str(tmp_path / "landed")).collect()} == asked
        assert diff(table.collect(), [*good, *unanswered, repaired]) is None


def test_dates_come_back_where_they_were_exchanged(spark):
    def lines(asset, first, days):
        start = dt.datetime(2023, *first)
        return [(f"{asset}-usd-max.csv", n + 2, f"{start + dt.timedelta(days=n)} UTC", float(n % 5) if n else None, None, None) for n in range(days)]

    files = spark.createDataFrame(lines("early", (2, 3), 120) + lines("late", (2, 20), 60), HISTORY_ROWS)
    assets = spark.createDataFrame([("early",), ("late",)], "asset string")
    true = [(float(n % 5) if n else None, asset, dt.datetime(2023, *first) + dt.timedelta(days=n))
            for asset, first, days in (("early", (2, 3), 120), ("late", (2, 20), 60)) for n in range(days)]
    fetched = [(1.0, "early", dt.datetime(2023, 3, 2)), (1.0, "early", dt.datetime(2023, 2, 4)), (3.0, "early", dt.datetime(2024, 1, 2)),
               (None, None, None), (float("nan"), "other", dt.datetime(2023, 1, 2))]
    sound = spark.createDataFrame(true + fetched, "usd double, asset string, date timestamp_ntz")
    moved = sound.limit(0)
    for rows, exchanged in ((true, True), (fetched, False)):
        part = spark.createDataFrame(rows, sound.schema)
        wrong = part.where("asset = 'early' and day(date) <= 12")
        moved = moved.union(part.exceptAll(wrong).union(wrong.withColumn("date", exchange_day_and_month())) if exchanged else part)
    for old in (sound, moved):
        assert diff(restore_dates(old, files, assets).collect(), sound.collect()) is None
