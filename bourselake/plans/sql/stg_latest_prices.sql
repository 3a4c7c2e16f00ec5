SELECT * EXCLUDE (data_type, landed_at)
FROM stock_market_data
WHERE as_of_date IN (
    SELECT as_of_text FROM keyed_price_rows QUALIFY as_of_date::DATE = max(as_of_date::DATE) OVER ()
)
