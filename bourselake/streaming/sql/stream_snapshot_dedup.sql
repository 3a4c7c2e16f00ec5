SELECT DISTINCT ON (stock_symbol, as_of_text) * EXCLUDE (as_of_text, text_rank)
FROM keyed_price_rows
WHERE landed_at <= as_of_date + INTERVAL 48 HOUR
ORDER BY landed_at, text_rank
