SELECT snapped_at, CAST(CAST(timezone('UTC', try_strptime(replace(snapped_at, ' UTC', '+00:00'), '%Y-%m-%d %H:%M:%S%z')) AS DATE) AS TIMESTAMP) AS date
FROM (SELECT DISTINCT snapped_at FROM history_rows WHERE snapped_at IS NOT NULL)
