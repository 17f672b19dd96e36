SELECT day, count(*) AS plays FROM play_times GROUP BY ALL
