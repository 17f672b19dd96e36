SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share
FROM (
    SELECT level, dayofweek(start_time)::INT AS weekday, hour(start_time)::INT AS hour, count(*) AS plays,
        count(DISTINCT user_id) AS listeners
    FROM facts WHERE start_time IS NOT NULL GROUP BY ALL
)
