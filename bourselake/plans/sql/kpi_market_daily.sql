SELECT
    trade_date, count(DISTINCT stock_symbol) AS companies_traded,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume,
    avg(closing_price) AS avg_closing_price
FROM closing_bars
GROUP BY ALL
