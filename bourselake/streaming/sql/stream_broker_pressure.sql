SELECT
    scraped_date, symbol, period_range, bought::BIGINT AS total_buy_qty, sold::BIGINT AS total_sell_qty,
    (20001 * bought + sold) // nullif(2 * (bought + sold), 0) / 1e2 AS weekly_buy_pressure_pct,
    (20001 * sold + bought) // nullif(2 * (bought + sold), 0) / 1e2 AS weekly_sell_pressure_pct,
    CASE WHEN bought > 0 AND 2 * bought >= 3 * sold THEN 'BULLISH'
        WHEN sold > 0 AND 2 * sold >= 3 * bought THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment_status
FROM (
    SELECT scraped_date, symbol, period_range, sum(buy_qty) AS bought, sum(sell_qty) AS sold
    FROM broker_summary_all_dates
    GROUP BY ALL
)
