SELECT source, status, count(DISTINCT response_id) AS n_responses, count(*) AS n_rows,
       count(DISTINCT CASE WHEN error IS NOT NULL THEN response_id END) AS n_errors
FROM fetch_responses GROUP BY source, status
