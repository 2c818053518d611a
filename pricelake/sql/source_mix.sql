SELECT CAST(date AS DATE) AS day, source, count(*) AS n_rows, count(DISTINCT asset) AS n_assets
FROM raw_prices GROUP BY 1, 2
