WITH first_landings AS (
    SELECT stock_date_key, min(landed_at)::DATE AS first_landed_on FROM keyed_price_rows GROUP BY ALL
), landing_days AS (
    SELECT landed_at::DATE AS landed_on, max(as_of_date) AS newest FROM keyed_price_rows GROUP BY ALL
), stored_bars AS (
    SELECT * EXCLUDE (no_of_weeks, no_of_days) FROM share_history
)
SELECT
    bar.stock_date_key, bar.stock_symbol, bar.as_of_date, first_landed_on,
    CASE WHEN stored.stock_date_key IS NOT NULL THEN 'corrected'
        WHEN bar.as_of_date <= (SELECT max(newest) FROM landing_days WHERE landed_on < first_landed_on) THEN 'late'
        ELSE 'skipped_day' END AS reason
FROM bar_history AS bar
JOIN first_landings ON bar.stock_date_key = first_landings.stock_date_key
LEFT JOIN stored_bars AS stored ON bar.stock_date_key = stored.stock_date_key
WHERE bar IS DISTINCT FROM stored
