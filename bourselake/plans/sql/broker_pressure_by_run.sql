-- The pressure table that a run after each landing day computes.
WITH placed AS (
    SELECT
        *,
        row_number() OVER (stock ORDER BY -net_qty, broker_id NULLS LAST, period_range NULLS LAST) AS as_buyer,
        row_number() OVER (stock ORDER BY net_qty, broker_id NULLS LAST, period_range NULLS LAST) AS as_dumper,
        if(symbol IS NULL OR period_range IS NULL, NULL, broker_id) AS shown
    FROM broker_summary_by_run
    WINDOW stock AS (PARTITION BY run_day, symbol)
), weeks AS (
    SELECT
        run_day, scraped_date, period_range, symbol, sum(buy_qty) AS bought, sum(sell_qty) AS sold,
        map_from_entries(list((as_buyer, format('{} ({})', shown, net_qty)))) AS buyers,
        map_from_entries(list((as_dumper, format('{} ({})', shown, abs(net_qty))))) AS dumpers
    FROM placed
    GROUP BY ALL
)
SELECT
    run_day, scraped_date, period_range, symbol, bought::BIGINT AS total_buy_qty, sold::BIGINT AS total_sell_qty,
    (20001 * bought + sold) // nullif(2 * (bought + sold), 0) / 1e2 AS weekly_buy_pressure_pct,
    (20001 * sold + bought) // nullif(2 * (bought + sold), 0) / 1e2 AS weekly_sell_pressure_pct,
    buyers[1] AS rank_1_buyer,
    buyers[2] AS rank_2_buyer,
    buyers[3] AS rank_3_buyer,
    dumpers[1] AS rank_1_dumper,
    dumpers[2] AS rank_2_dumper,
    dumpers[3] AS rank_3_dumper,
    CASE WHEN bought > 0 AND 2 * bought >= 3 * sold THEN 'BULLISH'
        WHEN sold > 0 AND 2 * sold >= 3 * bought THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment_status
FROM weeks
