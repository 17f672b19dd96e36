SELECT * FROM listener_totals ORDER BY totalsongslistened, full_name NULLS LAST
