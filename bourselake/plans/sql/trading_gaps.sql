WITH market_days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM closing_bars GROUP BY trade_date
), debuts AS (
    SELECT stock_symbol, min(trade_date) AS debut FROM closing_bars GROUP BY ALL
), absences AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS gap_no
    FROM debuts
    JOIN market_days ON trade_date > debut
    ANTI JOIN closing_bars USING (stock_symbol, trade_date)
)
SELECT
    stock_symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missed_days,
    max(day_no) = (SELECT count(*) FROM market_days) AS ongoing
FROM absences
GROUP BY stock_symbol, gap_no
