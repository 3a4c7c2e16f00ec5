SELECT *, strftime(trade_date, 'year=%Y/month=%m/day=%d') AS folder FROM bar_history WHERE trade_date IS NOT NULL
