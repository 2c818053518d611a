WITH kept AS (SELECT usd, asset, date FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices WHERE asset IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1 AND isfinite(usd) AND usd > 0),
periods AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM kept
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM kept)
SELECT asset, period, period_start, arg_min(usd, date) AS open, max(usd) AS high, min(usd) AS low,
       arg_max(usd, date) AS close, count(DISTINCT CAST(date AS DATE)) AS n_days
FROM periods GROUP BY asset, period, period_start
