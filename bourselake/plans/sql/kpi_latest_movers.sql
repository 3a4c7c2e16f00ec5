SELECT stock_symbol, trade_date, closing_price AS ltp, difference_rs AS point_change, percent_change AS pct_change
FROM closing_bars
QUALIFY trade_date = max(trade_date) OVER ()
