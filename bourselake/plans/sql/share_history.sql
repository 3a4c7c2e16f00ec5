WITH runs AS (
    SELECT landed_at::DATE AS run_day, max(max(as_of_date)) OVER (ORDER BY landed_at::DATE) AS newest
    FROM keyed_price_rows
    GROUP BY landed_at::DATE
), marked_runs AS (
    SELECT *, row_number() OVER by_day AS run_no, lag(newest) OVER by_day AS mark
    FROM runs
    WINDOW by_day AS (ORDER BY run_day)
    QUALIFY first_value(newest) OVER by_day IS NOT NULL
), live_bars_by_run AS (
    SELECT DISTINCT ON (run_day, stock_symbol, as_of_text) *
    FROM keyed_price_rows JOIN marked_runs ON as_of_date::DATE = newest::DATE AND landed_at::DATE <= run_day
    ORDER BY landed_at DESC, text_rank
)
SELECT
    * EXCLUDE (landed_at, as_of_text, text_rank, run_day, newest, run_no, mark),
    weekofyear(as_of_date)::INT AS no_of_weeks,
    replace(dayname(as_of_date), 'Saturday', 'Weekend/Holiday') AS no_of_days
FROM live_bars_by_run
WHERE run_no = 1 OR as_of_date > mark
