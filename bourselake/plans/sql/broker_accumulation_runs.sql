WITH nets AS (
    SELECT
        symbol, broker_id, scraped_date, sum(net_qty) AS net,
        dense_rank() OVER (PARTITION BY symbol ORDER BY scraped_date) AS scrape_no,
        max(scraped_date) OVER (PARTITION BY symbol) AS last_scrape
    FROM broker_summary_all_dates WHERE symbol IS NOT NULL AND broker_id IS NOT NULL
    GROUP BY symbol, broker_id, scraped_date
), breaks AS (
    SELECT *, (lag(scrape_no) OVER own = scrape_no - 1 AND sign(lag(net) OVER own) = sign(net)) IS NOT TRUE AS opens
    FROM nets WINDOW own AS (PARTITION BY symbol, broker_id ORDER BY scraped_date)
), runs AS (
    SELECT *, count_if(opens) OVER (PARTITION BY symbol, broker_id ORDER BY scraped_date) AS run FROM breaks
)
SELECT
    symbol, broker_id, if(sum(net) > 0, 'accumulating', 'dumping') AS direction,
    min(scraped_date) AS first_date, max(scraped_date) AS last_date, count(*) AS scrapes,
    sum(net)::BIGINT AS net_qty, last_date = max(last_scrape) AS ongoing
FROM runs WHERE net != 0 GROUP BY symbol, broker_id, run HAVING scrapes >= 2
