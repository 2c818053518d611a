SELECT asset, date, count(*) AS n_rows, count(DISTINCT usd) AS n_prices,
       min(CASE WHEN isfinite(usd) THEN usd END) AS min_usd, max(CASE WHEN isfinite(usd) THEN usd END) AS max_usd
FROM raw_prices WHERE asset IS NOT NULL AND date IS NOT NULL
GROUP BY asset, date HAVING count(*) > 1
