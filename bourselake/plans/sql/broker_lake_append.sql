SELECT
    broker, round(quantity)::BIGINT AS quantity, type, symbol, period_range,
    CASE WHEN regexp_full_match(scraped_at, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
        AND trim(scraped_at) NOT LIKE '0000%' THEN try_cast(trim(scraped_at) AS TIMESTAMP) END AS scraped_at,
    if(landed_at::DATE < max(landed_at::DATE) OVER (), 1, 2) AS append_no
FROM broker_holding
