WITH counts AS (SELECT asset, count(*) AS approx_rows FROM raw_prices WHERE asset IS NOT NULL GROUP BY asset)
SELECT asset, approx_rows FROM counts
WHERE approx_rows >= 0.01 * (SELECT count(*) FROM raw_prices WHERE asset IS NOT NULL)
