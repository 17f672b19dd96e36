WITH song AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_name, duration
    FROM song_catalog ORDER BY song_id, delivered_on DESC, title DESC, artist_name DESC, duration DESC
), listener AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender
    FROM stored_users ORDER BY user_id, first_name DESC, last_name DESC, gender DESC
)
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, title, artist_name, duration,
    first_name, last_name, gender,
    start_time::DATE AS play_date, hour(start_time)::INT AS hour, dayofweek(start_time)::INT AS weekday
FROM stored_songplays LEFT JOIN song USING (song_id) LEFT JOIN listener USING (user_id)
