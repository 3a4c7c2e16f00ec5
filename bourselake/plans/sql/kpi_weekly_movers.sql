SELECT
    stock_symbol, trade_date, closing_price AS ltp, pct_change_7d,
    CASE sign(pct_change_7d) WHEN 1 THEN 'Gain' WHEN -1 THEN 'Loss' ELSE 'Flat' END AS weekly_direction
FROM kpi_momentum
QUALIFY trade_date = max(trade_date) OVER ()
