WITH days AS (
  SELECT DISTINCT asset, CAST(date AS DATE) AS day FROM raw_prices
  WHERE asset IS NOT NULL AND date IS NOT NULL),
prev AS (SELECT asset, day, lag(day) OVER (PARTITION BY asset ORDER BY day) AS p FROM days)
SELECT asset, CAST(p + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', p, day) - 1 AS INTEGER) AS missing_days
FROM prev WHERE datediff('day', p, day) > 1
