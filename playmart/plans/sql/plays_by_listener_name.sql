SELECT * FROM listener_totals
