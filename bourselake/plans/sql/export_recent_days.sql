SELECT
    window_days, strftime(as_of_date, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS row_count,
    count(DISTINCT stock_symbol) AS symbols, sum(ifnull(amount, 0)) AS total_amount
FROM (SELECT *, unnest([7, 30]) AS window_days FROM bar_history)
WHERE trade_date >= (SELECT max(as_of_date)::DATE FROM bar_history) - window_days
GROUP BY ALL
