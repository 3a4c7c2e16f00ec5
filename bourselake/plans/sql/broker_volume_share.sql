WITH totals AS (
    SELECT scraped_date, symbol, period_range, sum(buy_qty)::BIGINT AS bought, sum(sell_qty)::BIGINT AS sold
    FROM broker_summary_all_dates WHERE symbol IS NOT NULL AND period_range IS NOT NULL GROUP BY ALL
), spelt AS (
    SELECT *, list_transform(string_split(trim(period_range, ' '), ' - '), lambda part: CASE
        WHEN regexp_full_match(part, '[A-Z][a-z]+ [0-9]{1,2}(st|nd|rd|th) [1-9][0-9]{3}')
        THEN try_strptime(regexp_replace(part, '([0-9])[a-z]{2}', '\1'), '%B %d %Y')::DATE
    END) AS ends
    FROM totals
), periods AS (
    SELECT * REPLACE (CASE WHEN len(ends) = 2 AND ends[1] <= ends[2] THEN ends END AS ends) FROM spelt
)
SELECT
    scraped_date, symbol, period_range, ends[1] AS period_start, ends[2] AS period_end,
    bought AS total_buy_qty, sold AS total_sell_qty,
    count(trade_date) AS sessions, ifnull(sum(volume), 0)::DECIMAL(38, 0) AS market_volume,
    CASE WHEN sum(volume) > 0 THEN 100 * bought::DOUBLE / sum(volume) END AS buy_share_pct,
    CASE WHEN sum(volume) > 0 THEN 100 * sold::DOUBLE / sum(volume) END AS sell_share_pct
FROM periods LEFT JOIN closing_bars ON stock_symbol = symbol AND trade_date BETWEEN ends[1] AND ends[2]
GROUP BY scraped_date, symbol, period_range, ends, bought, sold
