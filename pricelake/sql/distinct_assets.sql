SELECT DISTINCT asset FROM raw_prices WHERE asset IS NOT NULL
