WITH streams AS (
    SELECT * FROM (SELECT DISTINCT userid, sessionid, moment, length FROM plays)
    WHERE COLUMNS(*) IS NOT NULL AND length BETWEEN 1 AND 86400
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM streams o
        WHERE o.userid = s.userid AND o.sessionid <> s.sessionid
            AND o.moment <= s.moment AND s.moment < o.moment + to_seconds(floor(o.length))
    ) AS is_shared
    FROM streams s
)
SELECT userid AS user_id, count(*) AS streams, count(*) FILTER (is_shared) AS overlapping,
    count(DISTINCT moment::DATE) FILTER (is_shared) AS overlap_days, min(moment) FILTER (is_shared) AS first_overlap
FROM judged GROUP BY userid HAVING bool_or(is_shared)
