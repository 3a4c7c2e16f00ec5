SELECT * REPLACE (row_number() OVER (ORDER BY company_id NULLS LAST) AS company_id)
FROM (
    SELECT DISTINCT ON (company_id) *
    FROM company
    ORDER BY company_name DESC NULLS FIRST, stock_symbol NULLS LAST, sector_id NULLS LAST, sector_name NULLS LAST
)
