SELECT
    strftime(trade_date, 'year=%Y/month=%m/day=%d') AS folder, export_no, count(*) AS row_count,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume, max(as_of_date) AS last_as_of
FROM (
    SELECT *, 1 AS export_no FROM bars_before_last_landing_day ANTI JOIN live_bars USING (trade_date)
    UNION ALL
    SELECT *, 2 FROM bar_history SEMI JOIN live_bars USING (trade_date)
)
WHERE trade_date IS NOT NULL
GROUP BY ALL
