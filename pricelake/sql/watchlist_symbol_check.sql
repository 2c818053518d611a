WITH listed AS (SELECT DISTINCT asset FROM (SELECT unnest(currencies) AS asset FROM watchlist) WHERE asset IS NOT NULL),
looked AS (SELECT l.asset, s.symbol FROM listed l LEFT JOIN symbol_map s ON l.asset = s.asset),
shared AS (SELECT symbol FROM symbol_map GROUP BY symbol HAVING count(*) > 1)
SELECT asset, symbol, 'no_symbol' AS issue FROM looked WHERE symbol IS NULL
UNION ALL
SELECT asset, symbol, 'untrimmed_symbol' FROM looked WHERE regexp_matches(symbol, '^\s|\s$')
UNION ALL
SELECT asset, symbol, 'lowercase_symbol' FROM looked WHERE regexp_matches(symbol, '[a-z]')
UNION ALL
SELECT asset, symbol, 'shared_symbol' FROM looked WHERE symbol IN (SELECT symbol FROM shared)
