SELECT
    stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
    sum(ifnull(amount, 0)) AS total_amount,
    sign(sum(ifnull(amount, 0)))
        * ((2 * abs((sum(ifnull(amount, 0)) * 1000000)::HUGEINT) + count(ifnull(amount, 0)) * 10000)
        // (2 * count(ifnull(amount, 0)) * 10000)) / 1e2 AS avg_amount,
    max(ifnull(amount, 0)) AS max_amount,
    row_number() OVER (ORDER BY total_amount DESC, stock_symbol NULLS LAST, company_name NULLS LAST)::INT AS rank
FROM bar_history
GROUP BY stock_symbol, company_name
QUALIFY rank <= 10
