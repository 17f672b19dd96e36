SELECT 'staging_events' AS table_name, count(*) AS row_count FROM app_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT * FROM star_counts
