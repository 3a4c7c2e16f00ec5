WITH series AS (
    SELECT
        stock_symbol, trade_date, closing_price,
        list(closing_price::DOUBLE) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS so_far
    FROM closing_bars
    WHERE closing_price IS NOT NULL
)
SELECT
    * EXCLUDE (so_far),
    list_reduce(so_far, lambda smoothed, price: smoothed + 2 / 8 * (price - smoothed)) AS ema_7,
    list_reduce(so_far, lambda smoothed, price: smoothed + 2 / 31 * (price - smoothed)) AS ema_30
FROM series
