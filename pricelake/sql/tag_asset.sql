SELECT file_name, CASE WHEN regexp_matches(file_name, '^.+-usd-max\.csv$') THEN regexp_extract(file_name, '^(.+)-usd-max\.csv$', 1) END AS asset FROM (SELECT DISTINCT file_name FROM history_rows)
