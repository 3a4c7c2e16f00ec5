-- The price bands: key, name, lowest and highest price.
WITH bands (band_key, band, lowest, highest) AS (
    VALUES (1, 'Penny Stock', 0.00, 10.00), (2, 'Low Tier', 10.01, 50.00), (3, 'Mid Tier', 50.01, 200.00),
        (4, 'High Tier', 200.01, 1000.00), (5, 'Ultra High Tier', 1000.01, 9999999.99)
)
SELECT
    trade_date, ifnull(band_key, 0) AS price_band_key, ifnull(band, 'Unbanded') AS band_name, count(*) AS stocks,
    try_cast(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume, sum(ifnull(amount, 0)) AS total_amount,
    avg(percent_change) AS avg_return
FROM closing_bars LEFT JOIN bands ON closing_price BETWEEN lowest AND highest
GROUP BY ALL
