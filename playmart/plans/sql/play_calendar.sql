SELECT * FROM play_times
