SELECT
    column_name, repeated_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
    count(DISTINCT whole_row.company_id) AS distinct_ids
FROM (
    SELECT
        company AS whole_row,
        unnest(['company_id', 'stock_symbol', 'company_name']) AS column_name,
        unnest([company_id::VARCHAR, stock_symbol, company_name]) AS repeated_value
    FROM company
)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
