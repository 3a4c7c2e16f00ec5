SELECT * FROM company_conformed WHERE stock_symbol <> ALL (SELECT stock_symbol FROM live_bars)
