WITH listed AS (SELECT DISTINCT asset FROM (SELECT unnest(currencies) AS asset FROM watchlist) WHERE asset IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS run_date
         FROM generate_series(DATE '2025-10-20', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
loaded AS (SELECT DISTINCT asset, CAST(date AS DATE) AS run_date FROM raw_prices
           WHERE asset IS NOT NULL AND date = date_trunc('day', date))
SELECT l.asset, d.run_date FROM listed l, days d
WHERE NOT EXISTS (SELECT 1 FROM loaded x WHERE x.asset = l.asset AND x.run_date = d.run_date)
