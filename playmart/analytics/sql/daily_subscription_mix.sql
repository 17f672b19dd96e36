WITH leveled AS (
    SELECT userid, ts, utc_day, level FROM requests WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), standing AS (
    SELECT log_day, userid, first(level ORDER BY ts DESC, level DESC) AS today,
        first(level ORDER BY ts DESC, level DESC) FILTER (utc_day < log_day) AS yesterday
    FROM log_days JOIN leveled ON utc_day <= log_day GROUP BY ALL
)
SELECT log_day AS as_of_date, level, count(*) FILTER (today = level) AS listeners,
    count(*) FILTER (today = level AND yesterday IS DISTINCT FROM level) AS gained,
    count(*) FILTER (yesterday = level AND today <> level) AS lost
FROM (SELECT * FROM log_days, (SELECT DISTINCT level FROM leveled)) LEFT JOIN standing USING (log_day)
GROUP BY log_day, level
