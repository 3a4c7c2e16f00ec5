SELECT
    stock_symbol, company_name, count(DISTINCT trade_date) AS total_trading_days,
    round(sqrt(var_samp(percent_change)), 6) AS daily_volatility_sd,
    round(sqrt(252 * var_samp(percent_change)), 6) AS annualized_volatility_sd,
    sign(sum(percent_change)) * ((2 * abs((sum(percent_change) * 1000000)::HUGEINT) + count(percent_change))
        // (2 * count(percent_change))) / 1e6 AS avg_daily_return_pct,
    max(percent_change) AS max_single_day_gain_pct,
    row_number() OVER (ORDER BY annualized_volatility_sd DESC, stock_symbol NULLS LAST, company_name NULLS LAST)::INT
        AS rank
FROM bar_history
WHERE percent_change IS NOT NULL
GROUP BY stock_symbol, company_name
HAVING min(trade_date) < max(trade_date)
QUALIFY rank <= 10
