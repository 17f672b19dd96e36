SELECT userid, ts, artist, song, song_id, artist_id
FROM plays JOIN (SELECT DISTINCT artist_name AS artist, title AS song, song_id, artist_id FROM song_catalog)
    USING (artist, song)
