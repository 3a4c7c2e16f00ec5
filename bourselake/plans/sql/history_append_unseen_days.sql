SELECT *, 1 AS load_no FROM bars_before_last_landing_day
UNION ALL
SELECT *, 2 FROM bar_history ANTI JOIN bars_before_last_landing_day USING (trade_date) WHERE trade_date IS NOT NULL
