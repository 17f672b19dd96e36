WITH days AS (
    SELECT user_id, played_on - (row_number() OVER (PARTITION BY user_id ORDER BY played_on))::INT AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS played_on FROM facts WHERE start_time IS NOT NULL)
), streaks AS (
    SELECT user_id, count(*) AS days FROM days GROUP BY user_id, streak
), favorites AS (
    SELECT DISTINCT ON (user_id) user_id, artist_id FROM facts WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id ORDER BY user_id, count(*) DESC, artist_id
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
    min(start_time) AS first_play, max(start_time) AS last_play, count(DISTINCT start_time::DATE) AS active_days,
    (SELECT coalesce(max(s.days), 0) FROM streaks s WHERE s.user_id = f.user_id) AS longest_streak,
    (SELECT a.artist_id FROM favorites a WHERE a.user_id = f.user_id) AS top_artist_id
FROM facts f WHERE user_id IS NOT NULL GROUP BY user_id
