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
WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)),
raw_keys AS (
  SELECT asset, date, count(*) AS n FROM raw_prices
  WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00'
  GROUP BY asset, date),
fact_keys AS (SELECT asset, date, count(*) AS f FROM fact GROUP BY asset, date),
both_keys AS (SELECT coalesce(r.asset, f.asset) AS asset, r.n, f.f
              FROM raw_keys r FULL OUTER JOIN fact_keys f ON r.asset = f.asset AND r.date = f.date),
per AS (
  SELECT asset, CAST(coalesce(sum(n), 0) AS BIGINT) AS raw_rows, count(n) AS raw_keys,
         CAST(coalesce(sum(f), 0) AS BIGINT) AS fact_rows,
         count(*) FILTER (WHERE n IS NOT NULL AND f IS NULL) AS missing_keys,
         count(*) FILTER (WHERE n IS NULL AND f IS NOT NULL) AS extra_keys
  FROM both_keys GROUP BY asset)
SELECT *, missing_keys = 0 AND extra_keys = 0 AND fact_rows = raw_keys AS ok
FROM per WHERE raw_keys > 0
