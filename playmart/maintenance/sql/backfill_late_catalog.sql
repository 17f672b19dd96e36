SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
    useragent AS user_agent, min(log_date) AS logged_on, min(greatest(log_date, delivered_on)) AS added_on
FROM play_songs GROUP BY ALL HAVING added_on > logged_on
