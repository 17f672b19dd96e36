WITH visits AS (
    SELECT DISTINCT userid, utc_day, min(utc_day) OVER (PARTITION BY userid) AS first_day
    FROM plays WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT log_day AS activity_date,
    count(DISTINCT userid) FILTER (utc_day = log_day) AS daily,
    count(DISTINCT userid) FILTER (utc_day >= log_day - 6) AS weekly,
    count(DISTINCT userid) AS monthly,
    count(DISTINCT userid) FILTER (first_day = log_day) AS first_time
FROM log_days LEFT JOIN visits ON utc_day BETWEEN log_day - 29 AND log_day
GROUP BY log_day
