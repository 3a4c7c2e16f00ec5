SELECT
    scraped_date, symbol, broker_id, period_range,
    coalesce(sum(quantity) FILTER (regexp_full_match(lower(transaction_type), ' *buy *')), 0)::BIGINT AS buy_qty,
    coalesce(sum(quantity) FILTER (regexp_full_match(lower(transaction_type), ' *sell *')), 0)::BIGINT AS sell_qty,
    buy_qty - sell_qty AS net_qty
FROM (
    SELECT DISTINCT ON (scraped_date, symbol, broker_id, transaction_type, period_range) *
    FROM stg_broker_holding
    WHERE scraped_date IS NOT NULL
    ORDER BY scraped_at DESC, quantity DESC NULLS LAST
)
GROUP BY scraped_date, symbol, broker_id, period_range
