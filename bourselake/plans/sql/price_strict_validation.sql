WITH texts AS (
    UNPIVOT (SELECT *, as_of_date AS as_of_text FROM stock_market_data)
    ON COLUMNS(* EXCLUDE (stock_symbol, company_name, as_of_date_string, data_type, landed_at, as_of_text))
    INTO NAME column_name VALUE bad_text
)
SELECT stock_symbol, as_of_text AS as_of_date, landed_at, column_name, bad_text
FROM texts
WHERE NOT regexp_full_match(bad_text, ' *') AND NOT CASE
    WHEN column_name IN ('no_of_transactions', 'volume')
        THEN regexp_full_match(bad_text, ' *[+-]?[0-9]+ *') AND try_cast(bad_text AS BIGINT) IS NOT NULL
    WHEN column_name IN ('as_of_date', 'trade_date')
        THEN regexp_full_match(bad_text, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND trim(bad_text) NOT LIKE '0000%' AND try_cast(trim(bad_text) AS TIMESTAMP) IS NOT NULL
    ELSE regexp_full_match(bad_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND try_cast(bad_text AS DECIMAL(20, 6)) IS NOT NULL
END
