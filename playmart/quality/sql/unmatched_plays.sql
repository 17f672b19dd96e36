SELECT artist, song, count(*) AS plays, count(DISTINCT userid) AS listeners,
    min(log_date) AS first_log_date, max(log_date) AS last_log_date,
    EXISTS (SELECT 1 FROM song_catalog WHERE artist_name = artist) AS artist_known
FROM unmatched GROUP BY artist, song
