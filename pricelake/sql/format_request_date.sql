SELECT logical_date, strftime(CASE WHEN regexp_full_match(logical_date, '\d{4}-\d{1,2}-\d{1,2}')
     THEN try_cast(split_part(logical_date, '-', 1) || '-' || lpad(split_part(logical_date, '-', 2), 2, '0')
                   || '-' || lpad(split_part(logical_date, '-', 3), 2, '0') AS DATE) END, '%d-%m-%Y') AS request_date
FROM (SELECT DISTINCT logical_date FROM fetch_responses)
