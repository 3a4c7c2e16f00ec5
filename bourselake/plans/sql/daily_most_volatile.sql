WITH ranges AS (
    SELECT
        *, max_price - min_price AS true_range, (true_range * 1000000)::HUGEINT AS width,
        nullif(previous_closing * 1000000, 0)::HUGEINT AS base
    FROM latest_session_bars
)
SELECT
    stock_symbol, company_name, trade_date, max_price, min_price, true_range,
    sign(width) * sign(base) * ((2000000 * abs(width) + abs(base)) // (2 * abs(base))) / 1e4 AS volatility_pct,
    percent_change, volume,
    row_number() OVER (ORDER BY width / base DESC NULLS LAST, stock_symbol NULLS LAST, as_of_date, stock_date_key)::INT
        AS rank
FROM ranges
WHERE true_range IS NOT NULL
QUALIFY rank <= 10
