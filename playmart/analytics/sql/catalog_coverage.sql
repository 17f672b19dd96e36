WITH counted AS (
    SELECT song_id, (max(year) FILTER (year > 0))::INT // 10 * 10 AS decade,
        (SELECT count(*) FROM facts f WHERE f.song_id = c.song_id) AS song_plays
    FROM song_catalog c WHERE song_id IS NOT NULL GROUP BY song_id
), running AS (
    SELECT *, sum(song_plays) OVER (PARTITION BY decade ORDER BY song_plays DESC, song_id) - song_plays AS plays_above,
        sum(song_plays) OVER (PARTITION BY decade) AS decade_plays
    FROM counted
)
SELECT decade, count(*) AS songs, count(*) FILTER (song_plays = 0) AS never_played, sum(song_plays)::BIGINT AS plays,
    count(*) FILTER (5 * plays_above < 4 * decade_plays) AS songs_for_80_percent
FROM running GROUP BY decade
