WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS follows_silence
    FROM (SELECT DISTINCT userid, ts, moment FROM plays) WHERE COLUMNS(*) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY userid ORDER BY ts) AS session_no FROM marked
)
SELECT userid AS user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS plays
FROM numbered GROUP BY userid, session_no
