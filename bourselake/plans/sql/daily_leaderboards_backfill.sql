SELECT
    trade_date, board,
    row_number() OVER (
        PARTITION BY trade_date, board ORDER BY if(board = 'loser', measure, -measure), stock_symbol
    )::INT AS rank,
    stock_symbol, measure
FROM (
    SELECT
        *,
        unnest(['amount', 'volume', 'gainer', 'loser']) AS board,
        unnest([amount, volume, percent_change, percent_change]::DECIMAL(38, 6)[]) AS measure
    FROM closing_bars
)
WHERE measure IS NOT NULL
QUALIFY rank <= 10
