SELECT usd, asset, date, source, ingest_seq FROM raw_prices
ORDER BY asset ASC NULLS FIRST, date ASC NULLS FIRST, ingest_seq ASC NULLS FIRST,
         usd ASC NULLS FIRST, source ASC NULLS FIRST
LIMIT 5
