SELECT *, 1 AS load_no FROM bars_before_last_landing_day
UNION ALL
SELECT *, 2 FROM live_bars WHERE as_of_date > (SELECT max(as_of_date) FROM bars_before_last_landing_day)
