SELECT utc_day AS play_date, artist, count(DISTINCT (userid, sessionid, ts, song)) AS plays,
    count(DISTINCT userid) AS listeners,
    utc_day IN (SELECT utc_day FROM plays WHERE ts IS NOT NULL AND log_date >= DATE '2025-01-01') AS refreshed
FROM plays WHERE ts IS NOT NULL GROUP BY utc_day, artist
