SELECT *, false AS is_inferred FROM stored_users
UNION ALL
SELECT user_id, NULL, NULL, NULL, first(level ORDER BY start_time DESC NULLS LAST, level DESC NULLS LAST), true
FROM stored_songplays ANTI JOIN stored_users USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
