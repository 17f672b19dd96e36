SELECT DISTINCT ON (a.sessionid, a.ts, a.page) a.sessionid, a.ts, a.page, k.userid AS user_id, k.ts - a.ts AS gap_ms
FROM app_log a LEFT JOIN app_log k
    ON k.sessionid = a.sessionid AND k.userid IS NOT NULL AND abs(k.ts - a.ts) <= 1800000
WHERE a.userid IS NULL AND a.sessionid IS NOT NULL AND a.ts IS NOT NULL
ORDER BY a.sessionid, a.ts, a.page, abs(k.ts - a.ts), k.ts, k.userid
