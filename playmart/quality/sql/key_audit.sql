WITH keyed AS (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value, count(*) AS copies
    FROM users GROUP BY user_id, first_name, last_name, gender, level
    UNION ALL SELECT 'songs', song_id, 1 FROM songs
    UNION ALL SELECT 'artists', artist_id, 1 FROM artists
    UNION ALL SELECT 'time', start_time::VARCHAR, 1 FROM times
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM keyed GROUP BY table_name, key_value HAVING key_value IS NULL OR sum(copies) > 1
