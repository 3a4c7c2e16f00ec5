SELECT * EXCLUDE (landed_on) FROM landed_broker_rows
