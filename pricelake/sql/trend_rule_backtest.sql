-- Rolling means add a frame's finite prices from oldest to newest, then divide by their count.
WITH fact_kept AS (SELECT usd, asset, date, source, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices
    WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00'
  ) WHERE rn = 1),
fact AS (
SELECT usd, CASE WHEN len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) > 0
            THEN list_reduce(list_filter(list(usd) OVER w, lambda x: isfinite(x)), lambda a, b: a + b)
                 / len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) END AS mean_4week, max(CASE WHEN isfinite(usd) THEN usd END) OVER w AS max_4week,
       min(CASE WHEN isfinite(usd) THEN usd END) OVER w AS min_4week, asset, date
FROM fact_kept
WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)),
steps AS (
  SELECT asset, date, usd, lead(usd) OVER (PARTITION BY asset ORDER BY date) AS later,
         usd > 1.000000001 * mean_4week AS held
  FROM fact WHERE isfinite(usd) AND usd > 0)
SELECT asset, count(*) AS n_steps, count(*) FILTER (WHERE held) AS n_held,
       arg_max(later, date) / arg_min(usd, date) AS hold_growth,
       product(CASE WHEN held THEN later / usd ELSE 1 END) AS rule_growth
FROM steps WHERE later IS NOT NULL GROUP BY asset
