WITH held AS (
    SELECT 'app_log' AS table_name, userid AS user_id FROM app_log
    UNION ALL SELECT 'stored_songplays', user_id FROM stored_songplays
    UNION ALL SELECT 'stored_users', user_id FROM stored_users
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM app_log WHERE userid = user_id AND page = 'CloseAccount') AS is_closed FROM held
)
SELECT table_name, count(is_closed) AS rows_before, count(*) FILTER (is_closed) AS rows_deleted,
    count(*) FILTER (NOT is_closed) AS rows_after, count(DISTINCT user_id) FILTER (is_closed) AS users_deleted
FROM (VALUES ('app_log'), ('stored_songplays'), ('stored_users')) AS purged(table_name)
    LEFT JOIN judged USING (table_name)
GROUP BY table_name
