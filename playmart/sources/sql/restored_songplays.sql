SELECT * FROM stored_songplays
