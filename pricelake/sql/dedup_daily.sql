SELECT usd, asset, date, source, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY asset, date
      ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
  FROM raw_prices WHERE asset IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
