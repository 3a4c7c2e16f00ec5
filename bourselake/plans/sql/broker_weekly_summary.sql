SELECT * FROM broker_summary_all_dates QUALIFY scraped_date = max(scraped_date) OVER ()
