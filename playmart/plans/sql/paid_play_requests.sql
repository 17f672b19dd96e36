SELECT * FROM app_log WHERE page = 'NextSong' AND level = 'paid'
