WITH daily AS (
    SELECT
        stock_symbol, percent_change AS own,
        sum((percent_change * 1000000)::HUGEINT) OVER same_day / (count(*) OVER same_day * 1e6) AS market
    FROM closing_bars
    WHERE percent_change IS NOT NULL
    WINDOW same_day AS (PARTITION BY trade_date)
)
SELECT
    stock_symbol, count(*) AS observations,
    if(count(DISTINCT market) > 1, covar_pop(own, market) / var_pop(market), NULL) AS beta,
    avg(own) - beta * avg(market) AS alpha,
    if(beta IS NOT NULL AND count(DISTINCT own) > 1, corr(own, market) ** 2, NULL) AS r_squared
FROM daily
GROUP BY stock_symbol
HAVING observations >= 30
