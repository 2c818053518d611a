WITH d AS (SELECT *, CAST(timezone('UTC', try_strptime(replace(snapped_at, ' UTC', '+00:00'), '%Y-%m-%d %H:%M:%S%z')) AS DATE) AS day FROM history_rows)
SELECT file_name, CASE WHEN regexp_matches(file_name, '^.+-usd-max\.csv$') THEN regexp_extract(file_name, '^(.+)-usd-max\.csv$', 1) END AS asset, count(*) AS n_lines, count(DISTINCT line_no) AS n_distinct_lines,
       min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       count(*) FILTER (WHERE day IS NULL) AS n_bad_stamp
FROM d GROUP BY file_name
