WITH sectors AS (
    SELECT DISTINCT ON (stock_symbol) stock_symbol, sector_name AS sector FROM company_conformed ORDER BY company_id
), totals AS (
    SELECT
        trade_date, ifnull(sector, 'UNKNOWN') AS sector_name, count(*) AS stocks,
        sum(ifnull(amount, 0)) AS total_amount, avg(percent_change) AS avg_return,
        count(*) FILTER (percent_change > 0) AS gainers, count(*) FILTER (percent_change < 0) AS losers
    FROM closing_bars LEFT JOIN sectors USING (stock_symbol)
    GROUP BY ALL
)
SELECT *, 100 * total_amount / nullif(sum(total_amount) OVER (PARTITION BY trade_date), 0) AS turnover_share_pct
FROM totals
