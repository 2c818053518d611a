SELECT asset, date, usd FROM raw_prices
