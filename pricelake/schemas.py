"""Declared schemas of every stored table and payload.

Tables are always read with these schemas so a stray file can never change a
column's type, and so no schema inference pass runs over the data.
"""

from pyspark.sql import types as T

RAW_PRICES = T.StructType([
    T.StructField("usd", T.DoubleType()),
    T.StructField("asset", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])
RAW_COLUMNS = [f.name for f in RAW_PRICES.fields]

FACT_PRICES = T.StructType([
    T.StructField("usd", T.DoubleType()),
    T.StructField("mean_4week", T.DoubleType()),
    T.StructField("max_4week", T.DoubleType()),
    T.StructField("min_4week", T.DoubleType()),
    T.StructField("asset", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])
FACT_COLUMNS = [f.name for f in FACT_PRICES.fields]

FETCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("logical_date", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

HISTORY_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("snapped_at", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

# Columns of one history CSV file, in file order.
HISTORY_CSV = T.StructType([
    T.StructField("snapped_at", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

SYMBOL_MAP = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("currencies", T.ArrayType(T.StringType())),
])

# Quote payloads.  Price leaves are strings so that both bare JSON numbers and
# quoted numbers survive parsing; they are converted to doubles afterwards.
QUOTE_PAYLOAD = T.StructType([
    T.StructField("market_data", T.StructType([
        T.StructField("current_price", T.StructType([
            T.StructField("usd", T.StringType()),
        ])),
    ])),
    T.StructField("symbols", T.ArrayType(T.StructType([
        T.StructField("last", T.StringType()),
    ]))),
])

# One answer of a quote service, as landed before anything parses it.
QUOTE_ANSWER = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("logical_date", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("reason", T.StringType()),
])
