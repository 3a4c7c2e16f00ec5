SELECT
    stock_symbol, trade_date,
    count(percent_change) OVER recent AS observations,
    avg(percent_change) OVER recent AS avg_pct_change_30d,
    stddev_samp(percent_change) OVER recent AS stddev_pct_change_30d
FROM closing_bars
WINDOW recent AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS 29 PRECEDING)
