SELECT
    stock_symbol, trade_date, md5(stock_symbol) AS company_key, closing_price,
    100 * (closing_price - lag(closing_price, 1) OVER sessions)
        / nullif(lag(closing_price, 1) OVER sessions, 0) AS daily_return_pct,
    100 * (closing_price - lag(closing_price, 7) OVER sessions)
        / nullif(lag(closing_price, 7) OVER sessions, 0) AS pct_change_7d,
    100 * (closing_price - lag(closing_price, 30) OVER sessions)
        / nullif(lag(closing_price, 30) OVER sessions, 0) AS pct_change_30d
FROM closing_bars
WINDOW sessions AS (PARTITION BY stock_symbol ORDER BY trade_date)
