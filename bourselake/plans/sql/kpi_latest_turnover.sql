SELECT
    stock_symbol, trade_date, amount AS turnover, closing_price AS ltp,
    row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC NULLS LAST, stock_symbol) AS rank
FROM closing_bars
QUALIFY trade_date = max(trade_date) OVER ()
