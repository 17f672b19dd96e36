SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id) FROM stored_songplays GROUP BY ALL
