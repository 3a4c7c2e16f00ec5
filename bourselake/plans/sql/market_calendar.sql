WITH sessions AS (
    SELECT trade_date, count(*) AS bars FROM closing_bars GROUP BY ALL
), days AS (
    SELECT unnest(range(min(trade_date), max(trade_date) + 1, INTERVAL 1 DAY))::DATE AS trade_date FROM sessions
)
SELECT
    trade_date, strftime(trade_date, '%Y%m%d')::INT AS date_key,
    year(trade_date)::INT AS year, quarter(trade_date)::INT AS quarter, month(trade_date)::INT AS month,
    printf('%-9s', monthname(trade_date)) AS month_name, isodow(trade_date)::INT AS day_of_week,
    printf('%-9s', dayname(trade_date)) AS day_name, day_of_week > 5 AS is_weekend,
    ifnull(bars, 0) AS stocks, stocks > 0 AS is_market_day
FROM days LEFT JOIN sessions USING (trade_date)
