WITH played AS (
    SELECT * FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT a.artist, a.song, b.ts - a.ts AS gap
    FROM played a ASOF LEFT JOIN played b ON a.userid = b.userid AND a.sessionid = b.sessionid AND a.ts < b.ts
)
SELECT artist, song, count(*) AS plays, count(gap) AS judged, count(*) FILTER (gap < 30000) AS skips,
    skips / nullif(judged, 0) AS skip_rate
FROM gaps WHERE gap IS NULL OR gap >= 1000 GROUP BY artist, song
