-- Typed broker rows, with the day on which each landed.
SELECT
    broker AS broker_id, symbol, type AS transaction_type, round(abs(quantity))::BIGINT AS quantity,
    moment AS scraped_at, moment::DATE AS scraped_date, period_range, landed_at::DATE AS landed_on
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(scraped_at, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND trim(scraped_at) NOT LIKE '0000%' THEN try_cast(trim(scraped_at) AS TIMESTAMP) END AS moment
    FROM broker_holding
)
