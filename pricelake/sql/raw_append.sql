SELECT usd, asset, date, source, ingest_seq FROM raw_prices
UNION ALL
SELECT usd, asset, date, source, ingest_seq FROM raw_prices
