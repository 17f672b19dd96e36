SELECT DISTINCT start_time FROM plays
