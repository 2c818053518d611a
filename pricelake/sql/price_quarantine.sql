SELECT * FROM (
  SELECT usd, asset, date, source, ingest_seq,
    CASE WHEN asset IS NULL OR date IS NULL THEN 'null_key'
         WHEN usd IS NULL THEN 'null_price'
         WHEN NOT isfinite(usd) THEN 'non_finite_price'
         WHEN usd < 0 THEN 'negative_price'
         WHEN date <> date_trunc('day', date) THEN 'time_of_day' END AS reason
  FROM raw_prices)
WHERE reason IS NOT NULL
