"""Live daily ingest: call the quote services for a run and append the prices.

The chain for one run:

1. requests -- one (asset, logical_date, ingest_seq) per listed asset and run
   day, for example from a watchlist and a backfill plan;
2. the primary service is called once per (asset, run day); its answers are
   landed before anything parses them;
3. only requests whose primary answer has no usable price need the paid
   fallback: their assets' tickers are looked up and each distinct ticker is
   called once, and those answers are landed too;
4. both sets of answers are shaped like landed responses and decided by the
   same rules as the daily ingest: the primary price when usable, else the
   fallback price; everything else becomes a reject.

Nothing is appended before every request of the run is decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.dates import parse_run_date
from pricelake.operators.backfill import BACKFILL_START, backfill_requests
from pricelake.operators.responses import FALLBACK, PRIMARY, REQUEST_KEY, with_prices
from pricelake.plans.ingest import IngestResult, ingest_responses
from pricelake.schemas import FETCH_RESPONSES
from pricelake.sources import quotes


def _as_responses(df: DataFrame, source: str) -> DataFrame:
    rid = F.xxhash64(F.lit(source), *[F.col(c) for c in REQUEST_KEY])
    return df.select(
        rid.alias("response_id"), "asset", "logical_date", "ingest_seq",
        F.lit(source).alias("source"),
        (F.col("symbol") if "symbol" in df.columns else F.lit(None).cast("string")).alias("symbol"),
        "status", "body", "error", F.current_timestamp().alias("fetched_at"))


def live_requests(assets: DataFrame, run_day: str, ingest_seq: int) -> DataFrame:
    """One request per listed asset for one run day and run time."""
    return assets.select("asset").distinct().select(
        "asset", F.lit(str(run_day)).alias("logical_date"), F.lit(ingest_seq).cast("long").alias("ingest_seq"))


def fetch_and_ingest(requests: DataFrame, symbols: DataFrame, primary_caller, fallback_caller,
                     landing_root: str, raw_path: str, rejects_path: str,
                     fallback_since=None, partitions: int | None = None) -> IngestResult:
    """Run one live ingest; returns the appended rows and the rejects."""
    spark = requests.sparkSession
    root = landing_root.rstrip("/")
    reqs = requests.select(*REQUEST_KEY).withColumn("run_date", parse_run_date("logical_date"))
    dated = reqs.where(F.col("run_date").isNotNull())
    primary = quotes.fetch_dated_quotes(dated, primary_caller, f"{root}/primary", partitions=partitions)
    primary_rows = _as_responses(dated.join(primary, ["asset", "run_date"]), PRIMARY)
    primary_rows.write.mode("overwrite").parquet(f"{root}/responses_primary")
    primary_rows = spark.read.schema(FETCH_RESPONSES).parquet(f"{root}/responses_primary")

    ok = with_prices(primary_rows).groupBy(*REQUEST_KEY).agg(F.max("usable").alias("ok"))
    failed = ok.where(~F.col("ok")).select(*REQUEST_KEY)
    with_symbol = failed.join(symbols.select("asset", "symbol"), "asset")
    fallback = quotes.fetch_latest_quotes(with_symbol.select("symbol"), fallback_caller,
                                          f"{root}/fallback", partitions=partitions)
    fallback_rows = _as_responses(with_symbol.join(fallback, "symbol"), FALLBACK)

    invalid = reqs.where(F.col("run_date").isNull()).select(
        *REQUEST_KEY, F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"), F.lit("invalid run day").alias("error"))
    responses = (primary_rows.unionByName(fallback_rows)
                 .unionByName(_as_responses(invalid, PRIMARY)))
    return ingest_responses(responses, raw_path, rejects_path, fallback_since=fallback_since)


def catch_up(assets: DataFrame, raw: DataFrame, symbols: DataFrame, primary_caller, fallback_caller,
             landing_root: str, raw_path: str, rejects_path: str, ingest_seq: int,
             start=BACKFILL_START, end=None) -> IngestResult:
    """Fetch every listed asset's days from start to end that ``raw`` lacks, and append their prices.

    ``ingest_seq`` is the run time stored with each row. A repeated run asks
    again only for what is still missing. ``end`` defaults to today.
    """
    missing = backfill_requests(assets, raw, start, end)
    requests = missing.select("asset", F.col("run_date").cast("string").alias("logical_date"),
                              F.lit(ingest_seq).cast("long").alias("ingest_seq"))
    return fetch_and_ingest(requests, symbols, primary_caller, fallback_caller, landing_root, raw_path, rejects_path)
