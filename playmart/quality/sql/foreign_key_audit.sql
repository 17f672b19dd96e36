WITH looked_up AS (
    SELECT 'users' AS dimension, user_id::VARCHAR AS value,
        (SELECT count(*) FROM stored_users d WHERE d.user_id = f.user_id) AS hits
    FROM stored_songplays f
    UNION ALL
    SELECT 'songs', song_id, (SELECT count(*) FROM songs d WHERE d.song_id = f.song_id) FROM stored_songplays f
    UNION ALL
    SELECT 'artists', artist_id, (SELECT count(*) FROM artists d WHERE d.artist_id = f.artist_id)
    FROM stored_songplays f
)
SELECT dimension,
    count(hits) FILTER (value IS NULL) AS null_key_facts,
    count(value) FILTER (hits = 0) AS orphan_facts,
    count(DISTINCT value) FILTER (hits = 0) AS orphan_keys,
    count(*) FILTER (hits = 1) AS single_facts,
    count(*) FILTER (hits > 1) AS multiplied_facts,
    coalesce(sum(hits), 0)::BIGINT AS joined_rows
FROM (VALUES ('users'), ('songs'), ('artists')) AS dimensions(dimension) LEFT JOIN looked_up USING (dimension)
GROUP BY dimension
