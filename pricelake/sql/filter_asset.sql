SELECT usd, asset, date, source, ingest_seq FROM raw_prices WHERE asset = 'quixa'
