"""Streaming jobs over small files landed by the test, across batches and restarts."""

import datetime as dt
import json

from pricelake.schemas import FETCH_RESPONSES, RAW_PRICES
from pricelake.streaming import daily_counts, ingest_stream, latest_price, quarantine_stream
from pricelake.streaming.batch_log import BATCH, BatchLog, fold_batches

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def response(rid, asset, source, status, body, minutes):
    # Made-up landed answers for the test.
    return (rid, asset, "2026-03-01", 1, source, None if source == "primary" else "SYM", status, body,
            None if status == 200 else "failed", T0 + dt.timedelta(minutes=minutes))


def primary(price):
    return json.dumps({"market_data": {"current_price": {"usd": price}}})


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def test_ingest_stream_resolves_across_batches_exactly_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "decisions", "ckpt"))

    def ingested():
        return ingest_stream.publish_ingested(spark, "ingested_test", str(tmp_path / "raw"), out)

    def start():
        stream = spark.readStream.schema(FETCH_RESPONSES).option("maxFilesPerTrigger", 1).parquet(landing)
        return ingest_stream.start_ingest_stream(stream, out, ckpt)

    land(spark, [response(1, "a", "primary", 429, "busy", 0), response(2, "b", "primary", 200, primary(5.0), 1)],
         FETCH_RESPONSES, landing)
    run(start())
    assert {r.asset for r in ingested().collect()} == {"b"}
    land(spark, [response(3, "a", "fallback", 200, json.dumps({"symbols": [{"last": "7.5"}]}), 2),
                 response(2, "b", "primary", 200, primary(5.0), 1)], FETCH_RESPONSES, landing)
    run(start())
    run(start())
    got = sorted((r.asset, r.usd, r.source) for r in ingested().collect())
    assert got == [("a", 7.5, "fallback"), ("b", 5.0, "primary")]
    # a second fallback answer with a larger id, then a primary answer weeks late
    land(spark, [response(9, "a", "fallback", 200, json.dumps({"symbols": [{"last": "8.0"}]}), 3)], FETCH_RESPONSES, landing)
    run(start())
    assert {(r.asset, r.usd) for r in ingested().collect()} == {("a", 7.5), ("b", 5.0)}
    land(spark, [response(10, "a", "primary", 200, primary(7.0), 40_000)], FETCH_RESPONSES, landing)
    run(start())
    got = sorted((r.asset, r.usd, r.source) for r in ingested().collect())
    assert got == [("a", 7.0, "primary"), ("b", 5.0, "primary")]


def test_quarantine_stream_drops_redeliveries(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "quarantine", "ckpt"))
    rows = [response(1, "a", "primary", None, None, 0), response(2, "b", "primary", 503, "", 1),
            response(3, "c", "primary", 200, "<html></html>", 2), response(4, "d", "primary", 200, primary(1.0), 3)]
    land(spark, rows, FETCH_RESPONSES, landing)
    land(spark, rows[:1], FETCH_RESPONSES, landing)
    for _ in range(2):
        stream = spark.readStream.schema(FETCH_RESPONSES).option("maxFilesPerTrigger", 1).parquet(landing)
        run(quarantine_stream.start_quarantine_stream(stream, out, ckpt))
    got = sorted((r.response_id, r.reason) for r in spark.read.parquet(out).collect())
    assert got == [(1, "timeout"), (2, "http_error"), (3, "no_price")]


def test_latest_price_and_daily_counts_keep_late_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    day = dt.datetime(2026, 1, 10)
    land(spark, [(10.0, "a", day, "primary", 5), (2.0, "b", day, "fallback", 5)], RAW_PRICES, landing)
    land(spark, [(99.0, "a", day - dt.timedelta(days=3), "history", 9),
                 (float("nan"), "a", day + dt.timedelta(days=1), "primary", 9),
                 (11.0, "a", day, "primary", 6)], RAW_PRICES, landing)

    def stream():
        return spark.readStream.schema(RAW_PRICES).option("maxFilesPerTrigger", 1).parquet(landing)

    for _ in range(2):
        run(latest_price.start_latest_price_stream(spark, stream(), "latest_test", str(tmp_path / "snap"),
                                                   str(tmp_path / "ckpt1")))
        run(daily_counts.start_daily_counts_stream(stream(), str(tmp_path / "pairs"), str(tmp_path / "ckpt2")))
    latest = {r.asset: (r.date, r.usd) for r in spark.table("latest_test").collect()}
    assert latest == {"a": (day, 11.0), "b": (day, 2.0)}
    counts = {r.day: (r.n_rows, r.n_assets, r.n_fallback)
              for r in daily_counts.daily_counts(spark, "pairs_test", str(tmp_path / "table"), str(tmp_path / "pairs")).collect()}
    assert counts == {day.date(): (3, 2, 1), (day - dt.timedelta(days=3)).date(): (1, 1, 0),
                      (day + dt.timedelta(days=1)).date(): (1, 1, 0)}


class CrashAfterWrite(BatchLog):
    """Writes a batch's decisions, then dies before Spark notes that it is done."""

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated executor loss")


def test_ingest_stream_replays_a_crashed_batch_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "decisions", "ckpt"))

    def ingested():
        return ingest_stream.publish_ingested(spark, "crash_test", str(tmp_path / "raw"), out)

    def start(writer):
        stream = spark.readStream.schema(FETCH_RESPONSES).option("maxFilesPerTrigger", 1).parquet(landing)
        return ingest_stream.start_ingest_stream(stream, out, ckpt, write=writer)

    land(spark, [response(1, "a", "primary", 429, "busy", 0)], FETCH_RESPONSES, landing)
    land(spark, [response(2, "a", "fallback", 200, json.dumps({"symbols": [{"last": 3}]}), 1),
                 response(3, "b", "primary", 200, primary(4.0), 2)], FETCH_RESPONSES, landing)
    failed = False
    try:
        run(start(CrashAfterWrite(out)))
    except Exception:
        failed = True
    assert failed
    run(start(None))
    got = sorted((r.asset, r.usd) for r in ingested().collect())
    assert got == [("a", 3.0), ("b", 4.0)]


def test_folding_reads_new_batches_only_and_writes_their_months(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricelake.streaming.batch_log.MAX_PARTS", 4)
    log, root = BatchLog(str(tmp_path / "log")), tmp_path / "table"
    schema = "day date, asset string, n_rows bigint, n_fallback bigint"
    expected = {}
    for number in range(9):
        rows = [(dt.date(2026, 1 + number // 3, 1 + number % 2), asset, number, 0) for asset in ("a", None)]
        log(spark.createDataFrame(rows, schema), number)
        expected |= {(day, asset): n for day, asset, n, _ in rows}
        if number == 5:
            spark.sql("DROP VIEW fold_test")  # as a new process would find it with an in-memory catalog
        if number % 2:
            log(spark.createDataFrame(rows, schema), number)  # replayed
            table = fold_batches(spark, daily_counts.PAIRS, "fold_test", str(root), log.folder, daily_counts.PAIR, lambda rows: rows)
            (tmp_path / "log" / f"{BATCH}={number - 1}").rename(tmp_path / f"expired-{number}")  # folded batches may expire
            assert {(r.day, r.asset): r.n_rows for r in table.collect()} == expected
    assert len(daily_counts.PAIRS.current_parts(spark, "fold_test")) <= 4
    *_, newest = sorted(root.iterdir(), key=lambda p: p.name.split("-")[1])
    assert {p.name for p in newest.glob("month=2*")} == {"month=2026-03"}
