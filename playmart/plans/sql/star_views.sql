-- The views that the other definitions build on: the log with its times spelled out, and the star schema.
WITH requests AS (
    SELECT *, make_timestamp(ts * 1000) AS moment, CAST(make_timestamp(ts * 1000) AS DATE) AS utc_day
    FROM app_log
), plays AS (
    SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time FROM requests WHERE page = 'NextSong'
), play_songs AS (
    SELECT p.*, c.song_id, c.artist_id, c.delivered_on
    FROM plays p JOIN song_catalog c ON c.artist_name = p.artist AND c.title = p.song
), facts AS (
    SELECT DISTINCT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
        useragent AS user_agent
    FROM play_songs
), unmatched AS (
    SELECT * FROM plays p
    WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song)
), last_plays AS (
    SELECT * FROM plays WHERE ts IN (SELECT max(ts) FROM app_log GROUP BY userid)
), users AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level FROM last_plays
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
), artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
        artist_longitude AS longitude
    FROM song_catalog
), play_times AS (
    SELECT ts, start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
        month(start_time)::INT AS month, year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
    FROM plays
), times AS (
    SELECT DISTINCT * EXCLUDE (ts) FROM play_times
), star_counts AS (
    SELECT 'songplays' AS table_name, count(*) AS row_count FROM facts
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'songs', count(*) FROM songs
    UNION ALL SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'time', count(*) FROM times
), listener_totals AS (
    SELECT first_name || last_name AS full_name, count(*) AS totalsongslistened
    FROM facts JOIN users USING (user_id) JOIN songs USING (song_id)
    GROUP BY first_name, last_name
), artist_totals AS (
    SELECT name AS artist_name, count(*) AS total_songs_listened
    FROM facts JOIN artists USING (artist_id) JOIN songs USING (song_id)
    GROUP BY name
), log_days AS (
    SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_day FROM app_log
)
