WITH r AS (SELECT DISTINCT usd, asset, date, source, ingest_seq FROM raw_prices
  WHERE asset IS NOT NULL AND date IS NOT NULL AND ingest_seq IS NOT NULL AND isfinite(usd) AND usd > 0),
p AS (SELECT asset, date, usd FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY ingest_seq, usd) AS rn FROM r WHERE source = 'primary')
  WHERE rn = 1),
f AS (SELECT asset, usd, date_trunc('day', make_timestamp(ingest_seq)) AS date FROM r WHERE source = 'fallback')
SELECT f.asset, any_value(s.symbol) AS symbol, count(*) AS n_compared, median(f.usd / p.usd) AS median_ratio
FROM f JOIN p ON p.asset = f.asset AND p.date = f.date LEFT JOIN symbol_map s ON s.asset = f.asset
GROUP BY f.asset
