SELECT
    stock_symbol, company_name, trade_date, previous_closing, closing_price, percent_change, change_rs, volume,
    row_number() OVER (
        PARTITION BY side
        ORDER BY if(side = 'gainer', -1, 1) * percent_change, stock_symbol NULLS LAST, as_of_date, stock_date_key
    )::INT AS rank,
    side
FROM (SELECT *, unnest(['gainer', 'loser']) AS side FROM latest_session_bars WHERE percent_change IS NOT NULL)
QUALIFY rank <= 10
