SELECT DISTINCT ON (stock_symbol, as_of_text) * EXCLUDE (landed_at, as_of_text, text_rank)
FROM keyed_price_rows
WHERE as_of_date IS NOT NULL AND landed_at < (SELECT max(landed_at)::DATE FROM stock_market_data)
ORDER BY landed_at DESC, text_rank
