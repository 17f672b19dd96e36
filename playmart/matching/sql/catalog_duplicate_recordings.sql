WITH described AS (
    SELECT song_id, lower(artist_name) AS name, lower(title) AS title, duration
    FROM song_catalog WHERE isfinite(duration)
)
SELECT a.song_id, count(DISTINCT b.song_id) AS duplicates, least(a.song_id, min(b.song_id)) AS keep_song_id
FROM described a JOIN described b USING (name, title)
WHERE a.song_id <> b.song_id AND abs(a.duration - b.duration) <= 2
GROUP BY a.song_id
