SELECT list_name, CAST(pos - 1 AS INTEGER) AS pos, asset FROM (
  SELECT list_name, generate_subscripts(currencies, 1) AS pos, unnest(currencies) AS asset
  FROM watchlist)
