SELECT *, if(trim(scraped_at, ' ') = '', 'blank', 'unreadable') AS reason
FROM broker_holding
WHERE NOT regexp_full_match(scraped_at, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
    OR trim(scraped_at) LIKE '0000%'
    OR (scraped_at IS NOT NULL AND try_cast(trim(scraped_at) AS TIMESTAMP) IS NULL)
