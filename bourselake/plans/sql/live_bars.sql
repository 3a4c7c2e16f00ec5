SELECT * FROM bar_history QUALIFY rank() OVER (ORDER BY as_of_date::DATE DESC) = 1
