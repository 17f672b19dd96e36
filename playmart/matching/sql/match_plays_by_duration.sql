WITH played AS (SELECT artist, song, length, count(*) AS plays FROM plays GROUP BY ALL)
SELECT artist, song, length, played.plays, count(DISTINCT song_id) AS candidates,
    first(song_id ORDER BY CASE WHEN isfinite(duration - length) THEN abs(duration - length) END NULLS LAST, song_id)
        AS song_id
FROM played LEFT JOIN song_catalog ON artist_name = artist AND title = song AND song_id IS NOT NULL
GROUP BY artist, song, length, played.plays
