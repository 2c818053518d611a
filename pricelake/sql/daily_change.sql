-- Rolling means add a frame's finite prices from oldest to newest, then divide by their count.
WITH fact AS (WITH kept AS (SELECT usd, asset, date, source, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices
    WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00'
  ) WHERE rn = 1)
SELECT usd, CASE WHEN len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) > 0
            THEN list_reduce(list_filter(list(usd) OVER w, lambda x: isfinite(x)), lambda a, b: a + b)
                 / len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) END AS mean_4week, max(CASE WHEN isfinite(usd) THEN usd END) OVER w AS max_4week,
       min(CASE WHEN isfinite(usd) THEN usd END) OVER w AS min_4week, asset, date
FROM kept
WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)), prev AS (
  SELECT asset, date, usd, lag(date) OVER (PARTITION BY asset ORDER BY date) AS prev_date,
         lag(usd) OVER (PARTITION BY asset ORDER BY date) AS prev_usd
  FROM fact)
SELECT asset, date, usd, prev_date, prev_usd,
       CASE WHEN isfinite(usd) AND isfinite(prev_usd) THEN usd - prev_usd END AS change,
       CASE WHEN isfinite(usd) AND isfinite(prev_usd) AND prev_usd <> 0
            THEN (usd - prev_usd) / prev_usd END AS pct_change
FROM prev
