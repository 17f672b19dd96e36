SELECT * FROM artist_totals ORDER BY total_songs_listened DESC, artist_name NULLS LAST
