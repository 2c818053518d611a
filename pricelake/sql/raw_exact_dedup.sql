SELECT DISTINCT usd, asset, date, source, ingest_seq FROM raw_prices
