SELECT
    merged.*,
    CASE WHEN stored.stock_date_key IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS outcome
FROM bar_history AS merged
LEFT JOIN bars_before_last_landing_day AS stored ON merged.stock_date_key = stored.stock_date_key
