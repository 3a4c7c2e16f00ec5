SELECT DISTINCT ON (stock_symbol, trade_date) *
FROM bar_history
WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL
ORDER BY as_of_date DESC, stock_date_key DESC
