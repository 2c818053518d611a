WITH r AS (SELECT asset, CAST(date AS DATE) AS day FROM raw_prices
           WHERE asset IS NOT NULL AND date IS NOT NULL)
SELECT asset, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_present,
       CAST(datediff('day', min(day), max(day)) + 1 AS BIGINT) AS days_expected,
       count(DISTINCT day) / (datediff('day', min(day), max(day)) + 1) AS coverage,
       count(*) AS n_rows
FROM r GROUP BY asset
