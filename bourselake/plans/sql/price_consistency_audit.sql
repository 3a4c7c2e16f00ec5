SELECT *
FROM (
    SELECT stock_symbol, trade_date, unnest([
        if(min_price > max_price OR opening_price < min_price OR opening_price > max_price
            OR closing_price < min_price OR closing_price > max_price, 'range', NULL),
        if(least(volume, amount, no_of_transactions) < 0, 'negative', NULL),
        if(abs(difference_rs - closing_price + previous_closing) > 0.01, 'difference', NULL),
        if(previous_closing > 0 AND abs(percent_change * previous_closing - 100 * (closing_price - previous_closing))
            > 0.01 * previous_closing, 'percent', NULL),
        if(abs(previous_closing - lag(closing_price) OVER (PARTITION BY stock_symbol ORDER BY trade_date)) > 0.01,
            'previous_close', NULL)
    ]) AS rule
    FROM closing_bars
)
WHERE rule IS NOT NULL
