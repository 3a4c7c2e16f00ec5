WITH loads AS (
    SELECT
        landed_at,
        max(max(as_of_date)) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM keyed_price_rows
    GROUP BY landed_at
)
SELECT DISTINCT ON (landed_at, stock_symbol, as_of_text) * EXCLUDE (as_of_text, text_rank, mark)
FROM keyed_price_rows JOIN loads USING (landed_at)
WHERE as_of_date > ifnull(mark, '-infinity')
ORDER BY text_rank
