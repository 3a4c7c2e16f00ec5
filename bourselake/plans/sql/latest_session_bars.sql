SELECT *, difference_rs AS change_rs FROM live_bars QUALIFY trade_date = max(trade_date) OVER ()
