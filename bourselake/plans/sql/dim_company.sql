SELECT DISTINCT stock_symbol, company_name FROM live_bars WHERE stock_symbol IS NOT NULL
