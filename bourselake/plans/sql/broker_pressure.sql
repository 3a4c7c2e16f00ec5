SELECT * EXCLUDE (run_day)
FROM broker_pressure_by_run
WHERE run_day = (SELECT max(landed_at)::DATE FROM broker_holding)
