SELECT song_id, count(*) AS plays FROM facts GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
