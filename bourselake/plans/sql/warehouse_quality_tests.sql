WITH null_counts AS (
    SELECT 'company_conformed' AS table_name, count(*) - count(COLUMNS(['company_id', 'company_name']))
    FROM company_conformed
    UNION ALL BY NAME
    SELECT
        'live_bars' AS table_name, 0 AS loaded_at,
        count(*) - count(COLUMNS(['stock_symbol', 'company_name', 'as_of_date', 'trade_date']))
    FROM live_bars
    UNION ALL BY NAME
    SELECT
        'share_history' AS table_name, 0 AS loaded_at,
        count(*) - count(COLUMNS(['stock_date_key', 'stock_symbol', 'company_name', 'as_of_date', 'trade_date']))
    FROM share_history
), results AS (
    SELECT table_name, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'company_conformed', 'company_id', 'unique', count(company_id)
    FROM (SELECT company_id FROM company_conformed GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'share_history', 'stock_date_key', 'unique', count(stock_date_key)
    FROM (SELECT stock_date_key FROM share_history GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
