SELECT usd, asset, date, source, ingest_seq FROM raw_prices
WHERE date >= TIMESTAMP '2025-09-01 00:00:00'
