WITH lines AS (
  SELECT regexp_extract(file_name, '^(.+)-usd-max\.csv$', 1) AS asset, line_no, price, market_cap,
         try_strptime(replace(snapped_at, ' UTC', '+00:00'), '%Y-%m-%d %H:%M:%S%z') AS inst
  FROM history_rows WHERE regexp_matches(file_name, '^.+-usd-max\.csv$')),
counted AS (
  SELECT asset, CAST(timezone('UTC', inst) AS DATE) AS day, price, market_cap,
         row_number() OVER (PARTITION BY asset, CAST(timezone('UTC', inst) AS DATE) ORDER BY inst, line_no) AS place
  FROM lines WHERE inst IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0),
series AS (SELECT asset, day, price, market_cap FROM counted WHERE place = 1),
days AS (
  SELECT s.day, count(*) AS n_assets, sum(s.market_cap) AS market_cap,
         sum(p.market_cap * s.price / p.price) / sum(p.market_cap) AS growth
  FROM series s LEFT JOIN series p ON p.asset = s.asset AND p.day = s.day - 1
  GROUP BY s.day)
SELECT day, n_assets, market_cap,
       100.0 * coalesce(product(growth) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING), 1.0) AS index_level
FROM days
