"""Quote services: fetch prices for a whole table of requests on the executors.

A request table holds one row per call to make, with its address in a
column.  The calls run inside ``mapInPandas`` with a small thread pool per
task, so the number of partitions bounds how many calls hit a service at
once.  Failed and timed-out calls become rows, never job failures.  Every
answer is landed in storage before anything parses it: Spark may recompute a
lazy DataFrame, and a quote call must not be repeated because of that.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.functions.dates import format_request_date
from pricelake.functions.urls import fill_template

# URL templates of the two services; {id}, {day} and {symbol} are filled in
# percent-encoded.
PRIMARY_URL = ("https://primary.example/api/v3/coins/{id}/history"
               "?date={day}&localization=false")
FALLBACK_URL = "https://fallback.example/v1/getData?symbol={symbol}"
TIMEOUT_SECONDS = 10.0
# Calls that may be open to one service at a time.
MAX_CONCURRENT_CALLS = 64

# A caller answers one URL with (status, body, error); status is None when no
# answer came back, for example after a timeout.
Caller = Callable[[str], tuple]


class HttpCaller:
    """HTTP GET with a timeout and an optional bearer token.

    The token is read from an environment variable on the executor at call
    time, so it never appears in a column, a plan or a stored row.
    """

    def __init__(self, timeout: float = TIMEOUT_SECONDS, token_env: str | None = None):
        self.timeout = timeout
        self.token_env = token_env

    def __call__(self, url: str) -> tuple:
        import os
        import socket
        import urllib.error
        import urllib.request

        headers = {"Accept": "application/json"}
        if self.token_env:
            token = os.environ.get(self.token_env)
            if token:
                headers["Authorization"] = f"Bearer {token}"
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            try:
                body = e.read().decode("utf-8", "replace") if e.fp else None
            except Exception:  # the status counts even if its body never arrives
                body = None
            return e.code, body, f"HTTP Error {e.code}: {e.reason}"
        except (TimeoutError, socket.timeout):
            return None, None, f"timed out after {self.timeout:g} s"
        except Exception as e:  # any transport failure becomes a row
            return None, None, f"{type(e).__name__}: {e}"


def answer_within(caller: Caller, urls: list[str], limit: float, threads: int) -> list[tuple]:
    """A caller's answer to each URL, or a row that says why there is none within ``limit`` seconds.

    Up to ``threads`` threads make one call after another. A thread whose call
    takes too long is left behind and replaced, so a service that sends its
    answer slowly can't hold the task.
    """
    import threading
    import time
    from collections import deque

    waiting, began, answers, done = deque(range(len(urls))), {}, {}, threading.Event()
    late = (None, None, f"timed out after {limit:g} s")

    def work():
        while waiting:
            try:
                i = waiting.popleft()
            except IndexError:  # another thread took the last one
                return
            began[i] = time.monotonic()
            try:
                answer = caller(urls[i])
            except Exception as e:  # whatever a caller raises becomes a row
                answer = (None, None, f"{type(e).__name__}: {e}")
            if answers.setdefault(i, answer) is late:  # time was up, and a new thread goes on
                return
            del began[i]
            if len(answers) == len(urls):
                done.set()

    def start_thread():
        threading.Thread(target=work, daemon=True).start()

    for _ in range(min(threads, len(urls))):
        start_thread()
    while len(answers) < len(urls):
        now = time.monotonic()
        done.wait(min(began.copy().values(), default=now) + limit - now)
        for i, start in began.copy().items():
            if time.monotonic() - start >= limit and answers.setdefault(i, late) is late:
                del began[i]
                start_thread()
    return [answers[i] for i in range(len(urls))]


def spread_calls(calls: DataFrame, partitions: int | None, threads: int) -> DataFrame:
    """Deal calls out to tasks: enough to keep MAX_CONCURRENT_CALLS threads busy, no more."""
    if partitions is None:
        partitions = max(1, min(-(-calls.count() // threads), MAX_CONCURRENT_CALLS // threads))
    return calls.repartition(partitions)


def call_service(requests: DataFrame, caller: Caller, url_col: str = "url",
                 threads: int = 8, limit: float = TIMEOUT_SECONDS) -> DataFrame:
    """Call ``caller`` for every row's URL; adds status, body and error columns.

    A call that raises or takes more than ``limit`` seconds is a row with an error.
    """
    out_schema = T.StructType(list(requests.schema.fields) + list(schemas.QUOTE_ANSWER.fields))

    def run(batches):
        for pdf in batches:
            answers = answer_within(caller, pdf[url_col].tolist(), limit, threads)
            pdf = pdf.copy()
            pdf["status"] = pd.array([a[0] for a in answers], dtype="Int32")
            pdf["body"] = [a[1] for a in answers]
            pdf["error"] = [a[2] for a in answers]
            yield pdf

    return requests.mapInPandas(run, out_schema)


def land(df: DataFrame, path: str) -> DataFrame:
    """Write answers to storage and return them as read back from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dated_quote_requests(requests: DataFrame, template: str = PRIMARY_URL) -> DataFrame:
    """Distinct (asset, run_date) pairs with the primary service's address."""
    pairs = requests.select("asset", "run_date").distinct()
    url = fill_template(template, id=F.col("asset"), day=format_request_date("run_date"))
    return pairs.select("asset", "run_date", url.alias("url"))


def fetch_dated_quotes(requests: DataFrame, caller: Caller, landing_path: str,
                       template: str = PRIMARY_URL, partitions: int | None = None,
                       threads: int = 8) -> DataFrame:
    """Primary quotes for every (asset, run_date): asset, run_date, url, status, body, error."""
    calls = dated_quote_requests(requests, template)
    calls = spread_calls(calls, partitions, threads)
    return land(call_service(calls, caller, threads=threads), landing_path)


def latest_quote_requests(symbols: DataFrame, template: str = FALLBACK_URL) -> DataFrame:
    """Distinct tickers with the fallback service's address."""
    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return distinct.select("symbol", fill_template(template, symbol=F.col("symbol")).alias("url"))


def fetch_latest_quotes(symbols: DataFrame, caller: Caller, landing_path: str,
                        template: str = FALLBACK_URL, partitions: int | None = None,
                        threads: int = 8) -> DataFrame:
    """Latest fallback quotes for every ticker: symbol, url, status, body, error."""
    calls = latest_quote_requests(symbols, template)
    calls = spread_calls(calls, partitions, threads)
    return land(call_service(calls, caller, threads=threads), landing_path)
