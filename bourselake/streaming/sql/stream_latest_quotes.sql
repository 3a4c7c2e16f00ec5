SELECT DISTINCT ON (stock_symbol) *
FROM bar_history
WHERE stock_symbol IS NOT NULL
ORDER BY as_of_date DESC, stock_date_key DESC
