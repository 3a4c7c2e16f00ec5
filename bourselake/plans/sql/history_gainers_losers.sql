WITH stocks AS (
    SELECT
        stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
        sign(sum(percent_change)) * ((2 * abs((sum(percent_change) * 1000000)::HUGEINT) + count(percent_change))
            // (2 * count(percent_change))) / 1e6 AS avg_percent_change,
        count(*) FILTER (percent_change > 0) AS gain_days,
        count(*) FILTER (percent_change < 0) AS loss_days,
        sign(sum(difference_rs)) * ((2 * abs((sum(difference_rs) * 1000000)::HUGEINT) + count(difference_rs))
            // (2 * count(difference_rs))) / 1e6 AS change_rs,
        sign(sum(volume)) * ((2 * abs(sum(volume)) * 100 + count(volume))
            // (2 * count(volume))) / 1e2 AS avg_volume
    FROM bar_history
    GROUP BY ALL
)
SELECT
    * EXCLUDE (side),
    row_number() OVER (
        PARTITION BY side
        ORDER BY if(side = 'gainer', -1, 1) * avg_percent_change NULLS LAST,
            stock_symbol NULLS LAST, company_name NULLS LAST
    )::INT AS rank,
    side
FROM (SELECT *, unnest(['gainer', 'loser']) AS side FROM stocks)
QUALIFY rank <= 100
