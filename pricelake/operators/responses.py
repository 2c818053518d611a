"""Landed quote responses: price extraction, request decisions and rejects.

A request is one (asset, logical_date, ingest_seq): one scheduled fetch of one
asset.  Its primary answer wins when usable; otherwise its fallback answer,
otherwise it stays unresolved.  Every decision is one grouped aggregate over
the responses, which Spark combines on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.dates import day_to_timestamp_ntz, parse_run_date
from pricelake.functions.prices import (
    FALLBACK_LITERAL,
    PRIMARY_LITERAL,
    as_written,
    decimal_number,
    fallback_price_text,
    is_finite,
    is_number_or_text,
    parse_payload,
    price_number,
    primary_price_text,
    round_price,
)

REQUEST_KEY = ["asset", "logical_date", "ingest_seq"]
PRIMARY = "primary"
FALLBACK = "fallback"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; redelivered copies are identical rows.

    Callers project the columns they need first, so the shuffle behind the
    dedup never carries response bodies.
    """
    return responses.dropDuplicates(["response_id"])


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload``: the parsed body; anything that is not exactly one JSON object gives null.

    The parser runs once a row: its result comes out of a generator of one
    row, while the planner would copy a plain expression into every other one
    that reads it.
    """
    bound = responses.select("*", F.inline(F.array(F.struct(parse_payload("body").alias("payload")))))
    return bound.withColumn("payload", F.when(F.size("payload") == 1, F.get("payload", 0)))


def price_text(as_in_body: bool = False) -> Column:
    """The raw price text of a parsed body: the primary or fallback path by source.

    JSON strings give their content and JSON numbers their numeric text.
    With ``as_in_body`` a bare number is returned exactly as the body writes
    it (``0.00048`` rather than ``4.8E-4``); both forms name the same double,
    so decisions skip that extra pass over the body.
    """
    primary, fallback = primary_price_text("payload"), fallback_price_text("payload")
    if as_in_body:
        primary = as_written("body", primary, PRIMARY_LITERAL)
        fallback = as_written("body", fallback, FALLBACK_LITERAL)
    return F.when(F.col("source") == PRIMARY, primary).when(F.col("source") == FALLBACK, fallback)


def with_prices(responses: DataFrame, as_in_body: bool = False) -> DataFrame:
    """Add price_text, usd (numeric or null) and usable to each response.

    A price is usable when the call answered 200 and the price is a finite
    number; zero counts.
    """
    usable = (F.col("status") == 200) & F.coalesce(is_finite("usd"), F.lit(False))
    return (with_payload(responses).withColumn("price_text", price_text(as_in_body)).drop("payload")
            .withColumn("usd", price_number("price_text"))
            .withColumn("usable", F.coalesce(usable, F.lit(False))))


def json_nested_price(responses: DataFrame) -> DataFrame:
    """Primary bodies: response_id and the decimal price at market_data.current_price.usd."""
    usd = decimal_number(primary_price_text("payload"))
    prim = with_payload(responses.where(F.col("source") == PRIMARY)).select("response_id", usd.alias("usd"))
    return distinct_responses(prim)


def json_first_quote(responses: DataFrame) -> DataFrame:
    """Fallback bodies: response_id and the decimal price of the first quote."""
    usd = decimal_number(fallback_price_text("payload"))
    fb = with_payload(responses.where(F.col("source") == FALLBACK)).select("response_id", usd.alias("usd"))
    return distinct_responses(fb)


def cast_prices(responses: DataFrame) -> DataFrame:
    """Each response's raw price text and its double, NaN and infinities included."""
    priced = with_prices(responses, as_in_body=True)
    proper = (F.when(F.col("source") == PRIMARY, is_number_or_text("body", "$.market_data.current_price.usd"))
              .otherwise(is_number_or_text("body", "$.symbols[0].last")))
    return distinct_responses(priced.where(F.col("price_text").isNotNull() & proper)
                              .select("response_id", "price_text", "usd"))


def stamp_run_date(responses: DataFrame) -> DataFrame:
    """Each response with its run day at midnight as the raw table's date."""
    date = day_to_timestamp_ntz(parse_run_date("logical_date"))
    return distinct_responses(responses.select(
        "response_id", "asset", "source", date.alias("date")))


# Columns a priced response keeps once its body has been read.
PRICED_COLUMNS = ["response_id", "asset", "logical_date", "ingest_seq", "source", "status",
                  "usd", "usable"]


def priced_responses(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Responses reduced to their request, source, status and parsed price.

    The body is read here once and dropped, so later shuffles and any state
    carried between micro-batches stay small.  ``extra`` keeps more columns,
    such as an event time a stream needs for its watermark.
    """
    return (with_prices(responses).where(F.col("source").isin(PRIMARY, FALLBACK))
            .select(*PRICED_COLUMNS, *extra))


def decide_requests(responses: DataFrame, fallback_since=None) -> DataFrame:
    """One row per request with its outcome; see :func:`decide_priced`."""
    return decide_priced(priced_responses(responses), fallback_since)


def decide_priced(priced: DataFrame, fallback_since=None) -> DataFrame:
    """One row per request with its outcome.

    Columns: asset, logical_date, ingest_seq, run_date, usd, source (the row
    used, or null), response_id, has_fallback, refused_fallback.  Among usable
    rows the primary ranks first, then the smallest response_id.  With
    ``fallback_since`` a fallback price only counts for run days on or after
    that day, since the fallback quote carries no date of its own.

    Redelivered copies are identical rows; they cannot change a min or a
    max, so no separate dedup shuffle is needed before the grouping.
    """
    run_date = parse_run_date("logical_date")
    is_fb = F.col("source") == FALLBACK
    refused = F.lit(False)
    if fallback_since is not None:
        refused = is_fb & ~F.coalesce(run_date >= F.lit(str(fallback_since)).cast("date"), F.lit(False))
    candidate = F.col("usable") & ~refused
    rank = F.when(is_fb, 1).otherwise(0)
    best = F.min(F.when(candidate, F.struct(rank.alias("rank"), "response_id", "usd", "source")))
    decided = priced.groupBy(*REQUEST_KEY).agg(
        best.alias("best"),
        F.max(is_fb).alias("has_fallback"),
        F.max(F.col("usable") & refused).alias("refused_fallback"))
    return decided.select(
        *REQUEST_KEY,
        parse_run_date("logical_date").alias("run_date"),
        F.col("best.usd").alias("usd"),
        F.col("best.source").alias("source"),
        F.col("best.response_id").alias("response_id"),
        "has_fallback", "refused_fallback")


def fallback_symbols(responses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Tickers to ask the fallback service for: those of assets whose request
    got no usable primary price.  Assets without a ticker ask for nothing.
    """
    priced = with_prices(responses)
    primary_ok = F.when(F.col("source") == PRIMARY, F.col("usable"))
    per_request = priced.groupBy(*REQUEST_KEY).agg(F.max(primary_ok).alias("ok"))
    needing = per_request.where(~F.coalesce(F.col("ok"), F.lit(False))).select("asset").distinct()
    return symbols.join(needing, "asset", "left_semi").select("symbol").distinct()


def source_failover(decided: DataFrame) -> DataFrame:
    """Each request's price and the source that supplied it, null when none."""
    return decided.select(*REQUEST_KEY, "usd", "source")


def resolved_rows(decided: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw-table rows for requests with a price and a valid run day, with the columns in ``keep``."""
    ok = decided.where(F.col("source").isNotNull() & F.col("run_date").isNotNull())
    return ok.select("usd", "asset", day_to_timestamp_ntz("run_date").alias("date"),
                     "source", "ingest_seq", *keep)


def reject_reason(decided: DataFrame) -> Column:
    """Why a request stays unresolved; null when it was resolved."""
    return (F.when(F.col("run_date").isNull(), "bad_date")
            .when(F.col("source").isNotNull(), F.lit(None))
            .when(F.col("refused_fallback"), "fallback_refused")
            .when(~F.col("has_fallback"), "no_fallback")
            .otherwise("fallback_failed"))


def unresolved_requests(decided: DataFrame) -> DataFrame:
    """Requests the ingest cannot resolve, with the first reason that applies."""
    reason = reject_reason(decided)
    return (decided.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*REQUEST_KEY, "reason"))


def failover_rate(decided: DataFrame) -> DataFrame:
    """Per run day: requests, and how many the primary, the fallback or nobody resolved."""
    src = F.col("source")
    daily = decided.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(src == PRIMARY, 1)).alias("n_primary"),
        F.count(F.when(src == FALLBACK, 1)).alias("n_fallback"),
        F.count(F.when(src.isNull(), 1)).alias("n_unresolved"))
    return daily.withColumn("fallback_share", F.col("n_fallback") / F.col("n_requests"))


def response_status_audit(responses: DataFrame) -> DataFrame:
    """Landed responses counted by source and HTTP status, redeliveries included."""
    return responses.groupBy("source", "status").agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.col("response_id"))).alias("n_errors"))


def quarantine_reason() -> Column:
    """Why a response carries no usable price: timeout, http_error or no_price."""
    return (F.when(F.col("status").isNull(), "timeout")
            .when(F.col("status") != 200, "http_error")
            .when(~F.col("usable"), "no_price"))


def quarantined_responses(responses: DataFrame, dedup: bool = True) -> DataFrame:
    """Responses without a usable price, with the first reason that applies.

    ``dedup=False`` leaves deduplication to the caller, as a stream does with
    its own stateful deduplication.
    """
    priced = with_prices(responses).withColumn("reason", quarantine_reason())
    bad = (priced.where(F.col("reason").isNotNull())
           .select("response_id", "asset", "logical_date", "source", "status", "reason"))
    return distinct_responses(bad) if dedup else bad


def spot_prices(responses: DataFrame, as_of) -> DataFrame:
    """Each asset's usable primary price for one run day, rounded for display.

    Among that day's requests the latest ingest_seq wins, then the smallest
    response_id.  Fallback answers are never used.
    """
    priced = with_prices(responses).where(
        (F.col("source") == PRIMARY) & F.col("usable")
        & (parse_run_date("logical_date") == F.lit(str(as_of)).cast("date")))
    best = F.max(F.struct("ingest_seq", (-F.col("response_id")).alias("neg_id"), "usd"))
    latest = priced.groupBy("asset").agg(best.alias("b"))
    return latest.select("asset", round_price("b.usd").alias("usd"),
                         F.lit(str(as_of)).cast("timestamp_ntz").alias("date"))
