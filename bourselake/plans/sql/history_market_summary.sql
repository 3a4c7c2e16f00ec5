SELECT
    count(DISTINCT stock_symbol) AS total_stocks, count(DISTINCT trade_date) AS no_of_day,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume, sum(ifnull(amount, 0)) AS total_amount,
    sign(sum(percent_change)) * ((2 * abs((sum(percent_change) * 1000000)::HUGEINT) + count(percent_change))
        // (2 * count(percent_change))) / 1e6 AS avg_return,
    sum(((percent_change > 0) IS TRUE)::INT)::BIGINT AS gain_stocks,
    sum(((percent_change < 0) IS TRUE)::INT)::BIGINT AS loss_stocks
FROM bar_history
