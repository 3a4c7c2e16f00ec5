WITH closes AS (
    SELECT * FROM closing_bars WHERE closing_price IS NOT NULL
), flows AS (
    SELECT
        scraped_date, broker_id, count(*) AS positions, count(*) - count(closing_price) AS unpriced_positions,
        ifnull(sum(buy_qty * closing_price), 0) AS buy_value, ifnull(sum(sell_qty * closing_price), 0) AS sell_value
    FROM broker_summary_all_dates ASOF LEFT JOIN closes ON symbol = stock_symbol AND scraped_date >= trade_date
    WHERE broker_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, buy_value - sell_value AS net_value,
    row_number() OVER (PARTITION BY scraped_date ORDER BY buy_value + sell_value DESC, broker_id)::INT AS rank
FROM flows
