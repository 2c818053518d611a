SELECT file_name, line_no, snapped_at AS date, price AS usd, market_cap, total_volume FROM history_rows
