WITH r AS (SELECT DISTINCT response_id, source, body FROM fetch_responses WHERE source = 'fallback'),
p AS (SELECT response_id, CASE WHEN NOT json_valid(body) THEN NULL
            WHEN source = 'primary' THEN json_extract_string(body, '$.market_data.current_price.usd')
            WHEN source = 'fallback' THEN json_extract_string(body, '$.symbols[0].last') END AS t FROM r)
SELECT response_id, CASE WHEN regexp_matches(t, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(t) AS DOUBLE) END AS usd FROM p
