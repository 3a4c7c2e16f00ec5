-- Typed raw rows, with the raw time text and each row's rank by its other texts within its snapshot.
SELECT
    md5(coalesce(stock_symbol, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(raw.as_of_date, '_dbt_utils_surrogate_key_null_')) AS stock_date_key,
    stock_symbol,
    company_name,
    CASE WHEN regexp_full_match(COLUMNS('^no_of_transactions$'), ' *[+-]?[0-9]+ *')
        THEN try_cast(COLUMNS('^no_of_transactions$') AS BIGINT) END AS '\0',
    CASE WHEN regexp_full_match(
            COLUMNS('^(.*_price|amount|previous_closing|difference_rs|percent_change)$'),
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(COLUMNS('^(.*_price|amount|previous_closing|difference_rs|percent_change)$') AS DECIMAL(20, 6))
        END AS '\0',
    CASE WHEN regexp_full_match(volume, ' *[+-]?[0-9]+ *') THEN try_cast(volume AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(ltv, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(ltv AS DECIMAL(20, 6)) END AS ltv,
    times[1] AS as_of_date,
    as_of_date_string,
    times[2]::DATE AS trade_date,
    landed_at,
    raw.as_of_date AS as_of_text,
    text_rank
FROM (
    SELECT
        *,
        [CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                AND trim(text) NOT LIKE '0000%'
            THEN try_cast(trim(text) AS TIMESTAMP) END FOR text IN [as_of_date, trade_date]] AS times,
        dense_rank() OVER (
            PARTITION BY stock_symbol, as_of_date
            ORDER BY [coalesce('+' || text, '') FOR text IN [
                company_name, no_of_transactions, max_price, min_price, opening_price, closing_price, amount,
                previous_closing, difference_rs, percent_change, volume, ltv, as_of_date_string, trade_date, data_type
            ]] DESC
        ) AS text_rank
    FROM stock_market_data
) AS raw
