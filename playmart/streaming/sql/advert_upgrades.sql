WITH seen AS (
    SELECT * FROM (SELECT DISTINCT userid, ts, moment, page FROM requests) WHERE COLUMNS(*) IS NOT NULL
)
SELECT u.userid AS user_id, u.moment AS upgraded_at, count(a.ts) AS adverts, max(a.moment) AS last_advert_at
FROM seen u LEFT JOIN seen a ON a.userid = u.userid AND a.page = 'Advert' AND u.ts - a.ts BETWEEN 0 AND 3600000
WHERE u.page = 'UpgradeDone' GROUP BY u.userid, u.moment
