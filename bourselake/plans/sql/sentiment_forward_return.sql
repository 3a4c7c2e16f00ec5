WITH closes AS (
    SELECT
        stock_symbol, trade_date,
        100 * (lead(closing_price, 7) OVER (PARTITION BY stock_symbol ORDER BY trade_date) - closing_price)
            / closing_price AS outcome
    FROM closing_bars
    WHERE closing_price > 0
)
SELECT
    scraped_date, sentiment_status, count(*) AS signals, count(outcome) AS measured,
    count(*) FILTER (outcome > 0) AS rises, count(*) FILTER (outcome < 0) AS falls,
    avg(outcome) AS avg_forward_return_pct
FROM stream_broker_pressure ASOF LEFT JOIN closes ON symbol = stock_symbol AND scraped_date >= trade_date
WHERE symbol IS NOT NULL
GROUP BY ALL
