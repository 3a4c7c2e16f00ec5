-- The summary that a run after each landing day computes, from the latest scrape date landed by then.
WITH runs AS (
    SELECT landed_on AS run_day, max(max(scraped_date)) OVER (ORDER BY landed_on) AS scraped_date
    FROM landed_broker_rows
    GROUP BY landed_on
)
SELECT
    run_day, scraped_date, symbol, broker_id, period_range,
    coalesce(sum(quantity) FILTER (regexp_full_match(lower(transaction_type), ' *buy *')), 0)::BIGINT AS buy_qty,
    coalesce(sum(quantity) FILTER (regexp_full_match(lower(transaction_type), ' *sell *')), 0)::BIGINT AS sell_qty,
    buy_qty - sell_qty AS net_qty
FROM (
    SELECT DISTINCT ON (run_day, scraped_date, symbol, broker_id, transaction_type, period_range) *
    FROM landed_broker_rows JOIN runs USING (scraped_date)
    WHERE landed_on <= run_day
    ORDER BY scraped_at DESC, quantity DESC NULLS LAST
)
GROUP BY run_day, scraped_date, symbol, broker_id, period_range
