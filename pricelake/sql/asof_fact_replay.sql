-- For each run day D, the kept rows visible then (no load time, or loaded before D+2 00:00);
-- the fact row for D comes from D's own row and the 27 visible kept rows before it.
-- Means add the frame's finite prices from oldest to newest.
WITH kept AS (SELECT usd, asset, date, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices
    WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00'
  ) WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS run_day
         FROM generate_series(DATE '2025-10-20', DATE '2026-05-31', INTERVAL 1 DAY) t(d)),
visible AS (
  SELECT d.run_day, k.* FROM days d JOIN kept k ON k.date <= CAST(d.run_day AS TIMESTAMP)
  WHERE k.ingest_seq IS NULL
     OR k.ingest_seq < epoch_us(CAST(d.run_day AS TIMESTAMP) + INTERVAL 2 DAY)),
targets AS (SELECT run_day, asset, usd FROM visible WHERE date = CAST(run_day AS TIMESTAMP)),
frames AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.run_day, v.asset ORDER BY v.date DESC) AS back
    FROM visible v JOIN targets t ON v.run_day = t.run_day AND v.asset = t.asset)
  WHERE back <= 28),
stats AS (
  SELECT run_day, asset,
         list(usd ORDER BY date) FILTER (WHERE isfinite(usd)) AS prices
  FROM frames GROUP BY run_day, asset)
SELECT t.run_day, t.asset, t.usd,
       CASE WHEN len(s.prices) > 0 THEN list_reduce(s.prices, lambda a, b: a + b) / len(s.prices) END AS mean_4week,
       list_max(s.prices) AS max_4week, list_min(s.prices) AS min_4week
FROM targets t JOIN stats s ON t.run_day = s.run_day AND t.asset = s.asset
