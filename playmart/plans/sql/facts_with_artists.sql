SELECT facts.artist_id, song_id, start_time, title, name
FROM facts JOIN artists USING (artist_id) JOIN songs USING (song_id)
