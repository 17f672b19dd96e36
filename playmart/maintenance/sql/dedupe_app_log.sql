SELECT * EXCLUDE (log_date), min(log_date) AS log_date, count(*) AS copies FROM app_log GROUP BY ALL
