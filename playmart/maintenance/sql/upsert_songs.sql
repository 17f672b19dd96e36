WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY song_id ORDER BY delivered_on DESC, title DESC, artist_id DESC, year DESC, duration DESC
    ) AS age
    FROM song_catalog WHERE song_id IS NOT NULL
), first_fill AS (
    SELECT DISTINCT ON (song_id) * FROM versions WHERE delivered_on < DATE '2024-11-01' ORDER BY song_id, age
)
SELECT v.song_id, v.title, v.artist_id, v.year, v.duration,
    (SELECT min(delivered_on) FROM versions WHERE song_id = v.song_id) AS first_delivered,
    v.delivered_on AS last_delivered,
    CASE
        WHEN f.song_id IS NULL THEN 'inserted'
        WHEN (v.title, v.artist_id, v.year, v.duration) IS DISTINCT FROM (f.title, f.artist_id, f.year, f.duration)
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM versions v LEFT JOIN first_fill f ON f.song_id = v.song_id
WHERE v.age = 1
