SELECT
    stock_symbol, company_name, trade_date, volume, closing_price, percent_change, change_rs,
    row_number() OVER (ORDER BY volume DESC, stock_symbol NULLS LAST, as_of_date, stock_date_key)::INT AS rank
FROM latest_session_bars
WHERE volume IS NOT NULL
QUALIFY rank <= 10
