WITH r AS (SELECT DISTINCT * FROM fetch_responses WHERE source IN ('primary', 'fallback')),
p AS (SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
            WHEN source = 'primary' THEN json_extract_string(body, '$.market_data.current_price.usd')
            WHEN source = 'fallback' THEN json_extract_string(body, '$.symbols[0].last') END AS t FROM r),
v AS (SELECT *, CASE WHEN regexp_matches(t, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(t) AS DOUBLE) END AS v FROM p),
u AS (SELECT *, coalesce(status = 200 AND isfinite(v), false) AS usable,
             CASE WHEN regexp_full_match(logical_date, '\d{4}-\d{1,2}-\d{1,2}')
     THEN try_cast(split_part(logical_date, '-', 1) || '-' || lpad(split_part(logical_date, '-', 2), 2, '0')
                   || '-' || lpad(split_part(logical_date, '-', 3), 2, '0') AS DATE) END AS run_date FROM v),
decided AS (
  SELECT asset, logical_date, ingest_seq, any_value(run_date) AS run_date,
         arg_min(v, CASE WHEN usable THEN (CASE WHEN source = 'primary' THEN 0 ELSE 1 END) * 1e15 + response_id END) AS usd,
         arg_min(source, CASE WHEN usable THEN (CASE WHEN source = 'primary' THEN 0 ELSE 1 END) * 1e15 + response_id END) AS source,
         bool_or(source = 'fallback') AS has_fallback
  FROM u GROUP BY asset, logical_date, ingest_seq),
listed AS (SELECT DISTINCT run_id, asset, logical_date, ingest_seq FROM run_requests),
answered AS (
  SELECT l.run_id, l.asset, l.ingest_seq, d.usd, d.source, d.run_date, d.source IS NOT NULL AND d.run_date IS NOT NULL AS resolved
  FROM listed l LEFT JOIN decided d USING (asset, logical_date, ingest_seq))
SELECT run_id, usd, asset, CAST(run_date AS TIMESTAMP) AS date, source, ingest_seq FROM answered
WHERE run_id IN (SELECT run_id FROM answered GROUP BY run_id HAVING bool_and(resolved))
