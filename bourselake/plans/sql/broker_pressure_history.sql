-- A scrape date is stored by the first run that computes it, provided that the very first run stored rows.
SELECT * EXCLUDE (run_day)
FROM broker_pressure_by_run
QUALIFY run_day = min(run_day) OVER (PARTITION BY scraped_date)
    AND min(run_day) OVER () = (SELECT min(landed_at)::DATE FROM broker_holding)
