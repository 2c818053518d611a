-- Rounding as in round_price.sql.
WITH r AS (SELECT DISTINCT * FROM fetch_responses WHERE source IN ('primary', 'fallback')),
p AS (SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
            WHEN source = 'primary' THEN json_extract_string(body, '$.market_data.current_price.usd')
            WHEN source = 'fallback' THEN json_extract_string(body, '$.symbols[0].last') END AS t FROM r),
v AS (SELECT *, CASE WHEN regexp_matches(t, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(t) AS DOUBLE) END AS v FROM p),
u AS (SELECT *, coalesce(status = 200 AND isfinite(v), false) AS usable,
             CASE WHEN regexp_full_match(logical_date, '\d{4}-\d{1,2}-\d{1,2}')
     THEN try_cast(split_part(logical_date, '-', 1) || '-' || lpad(split_part(logical_date, '-', 2), 2, '0')
                   || '-' || lpad(split_part(logical_date, '-', 3), 2, '0') AS DATE) END AS run_date FROM v),
chosen AS (
  SELECT asset, v, row_number() OVER (PARTITION BY asset ORDER BY ingest_seq DESC, response_id ASC) AS rn
  FROM u WHERE source = 'primary' AND usable AND run_date = DATE '2026-06-30')
SELECT asset, CASE WHEN NOT isfinite(v) OR abs(v) >= 1e15 THEN v
       ELSE CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usd, TIMESTAMP '2026-06-30 00:00:00' AS date
FROM chosen WHERE rn = 1
