SELECT
    stock_symbol, year(trade_date)::INT AS year, quarter(trade_date)::INT AS quarter, month(trade_date)::INT AS month,
    count(*) AS trading_days,
    any_value(opening_price ORDER BY trade_date) AS opening_price,
    max(max_price) AS max_price,
    min(min_price) AS min_price,
    any_value(closing_price ORDER BY trade_date DESC) AS closing_price,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume,
    sum(ifnull(amount, 0)) AS total_amount
FROM closing_bars
WHERE year(trade_date) BETWEEN 2020 AND 2030
GROUP BY ALL
