SELECT
    trade_date,
    count(DISTINCT stock_symbol) AS total_stocks,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume,
    sum(ifnull(amount, 0)) AS total_amount,
    sign(sum(percent_change)) * ((2 * abs((sum(percent_change) * 1000000)::HUGEINT) + count(percent_change))
        // (2 * count(percent_change))) / 1e6 AS avg_return,
    count(*) FILTER (percent_change > 0) AS gainers,
    count(*) FILTER (percent_change < 0) AS losers
FROM live_bars
GROUP BY ALL
