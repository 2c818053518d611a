-- Rolling means add a frame's finite prices from oldest to newest, then divide by their count.
WITH old_build_kept AS (SELECT usd, asset, date, source, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices
    WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00' AND (ingest_seq IS NULL OR ingest_seq <= 1777593600000000)
  ) WHERE rn = 1),
old_build AS (
SELECT usd, CASE WHEN len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) > 0
            THEN list_reduce(list_filter(list(usd) OVER w, lambda x: isfinite(x)), lambda a, b: a + b)
                 / len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) END AS mean_4week, max(CASE WHEN isfinite(usd) THEN usd END) OVER w AS max_4week,
       min(CASE WHEN isfinite(usd) THEN usd END) OVER w AS min_4week, asset, date
FROM old_build_kept
WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)),
new_build_kept AS (SELECT usd, asset, date, source, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date
        ORDER BY ingest_seq ASC NULLS FIRST, usd ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM raw_prices
    WHERE asset IS NOT NULL AND date IS NOT NULL AND date >= TIMESTAMP '2025-09-01 00:00:00'
  ) WHERE rn = 1),
new_build AS (
SELECT usd, CASE WHEN len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) > 0
            THEN list_reduce(list_filter(list(usd) OVER w, lambda x: isfinite(x)), lambda a, b: a + b)
                 / len(list_filter(list(usd) OVER w, lambda x: isfinite(x))) END AS mean_4week, max(CASE WHEN isfinite(usd) THEN usd END) OVER w AS max_4week,
       min(CASE WHEN isfinite(usd) THEN usd END) OVER w AS min_4week, asset, date
FROM new_build_kept
WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT n.asset, n.date, n.usd, o.mean_4week AS old_mean_4week, n.mean_4week AS new_mean_4week, o.max_4week AS old_max_4week, n.max_4week AS new_max_4week, o.min_4week AS old_min_4week, n.min_4week AS new_min_4week
FROM new_build n JOIN old_build o USING (asset, date)
WHERE (n.mean_4week IS NULL) <> (o.mean_4week IS NULL) OR abs(n.mean_4week - o.mean_4week) > 1e-9 * greatest(abs(n.mean_4week), abs(o.mean_4week))
   OR (n.max_4week IS NULL) <> (o.max_4week IS NULL) OR abs(n.max_4week - o.max_4week) > 1e-9 * greatest(abs(n.max_4week), abs(o.max_4week))
   OR (n.min_4week IS NULL) <> (o.min_4week IS NULL) OR abs(n.min_4week - o.min_4week) > 1e-9 * greatest(abs(n.min_4week), abs(o.min_4week))
