-- Half-to-even rounding judged on the shortest decimal text of each price; prices of
-- 1e15 and above have no fractional digits left to round.
SELECT usd, CASE WHEN NOT isfinite(usd) OR abs(usd) >= 1e15 THEN usd
       ELSE CAST(round_even(CAST(CAST(usd AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usd_2dp
FROM (SELECT DISTINCT usd FROM raw_prices WHERE usd IS NOT NULL)
