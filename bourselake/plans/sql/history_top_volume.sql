SELECT
    stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume,
    sign(sum(ifnull(volume, 0))) * ((2 * abs(sum(ifnull(volume, 0))) * 100 + count(ifnull(volume, 0)))
        // (2 * count(ifnull(volume, 0)))) / 1e2 AS avg_volume,
    max(ifnull(volume, 0)) AS max_volume,
    row_number() OVER (
        ORDER BY sum(ifnull(volume, 0)) DESC, stock_symbol NULLS LAST, company_name NULLS LAST
    )::INT AS rank
FROM bar_history
GROUP BY stock_symbol, company_name
QUALIFY rank <= 10
