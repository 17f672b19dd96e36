WITH steps AS (
    SELECT artist, song, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song
    FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
), counts AS (
    SELECT *, count(*) AS transitions FROM steps WHERE artist <> next_artist OR song <> next_song GROUP BY ALL
)
SELECT artist, song,
    (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INT AS position,
    next_artist, next_song, transitions, transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM counts QUALIFY position <= 3
