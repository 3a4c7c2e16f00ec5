SELECT * EXCLUDE (as_of_text, text_rank) FROM keyed_price_rows
