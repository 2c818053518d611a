WITH listed AS (SELECT DISTINCT asset FROM (SELECT unnest(currencies) AS asset FROM watchlist) WHERE asset IS NOT NULL)
SELECT l.asset, s.symbol FROM listed l LEFT JOIN symbol_map s ON l.asset = s.asset
