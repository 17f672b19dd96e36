WITH delays AS (
    SELECT log_date, utc_day, log_date - utc_day AS delay, min(log_date) OVER (
        PARTITION BY artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method, page,
            registration, sessionid, song, status, ts, useragent, userid
    ) AS first_sent
    FROM requests
)
SELECT log_date, count(*) AS delivered,
    count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay = 1) AS late_1_day,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS late_2_to_7_days,
    count(*) FILTER (delay > 7) AS late_over_7_days,
    count(*) FILTER (delay IS NULL) AS no_time,
    count(DISTINCT utc_day) FILTER (delay > 0) AS days_reopened,
    count(*) FILTER (first_sent < log_date) AS sent_before
FROM delays GROUP BY log_date
