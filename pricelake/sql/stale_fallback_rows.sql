SELECT * FROM (
  SELECT usd, asset, date, source, ingest_seq,
         CAST(datediff('day', CAST(date AS DATE),
              CAST(make_timestamp(ingest_seq) AS DATE)) AS INTEGER) AS lag_days
  FROM raw_prices
  WHERE source = 'fallback' AND date IS NOT NULL AND ingest_seq IS NOT NULL)
WHERE lag_days > 1
