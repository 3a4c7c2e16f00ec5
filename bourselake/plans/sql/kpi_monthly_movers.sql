SELECT
    stock_symbol, trade_date, closing_price AS ltp, pct_change_30d,
    CASE sign(pct_change_30d) WHEN 1 THEN 'Gain' WHEN -1 THEN 'Loss' ELSE 'Flat' END AS monthly_direction
FROM kpi_momentum
QUALIFY trade_date = max(trade_date) OVER ()
