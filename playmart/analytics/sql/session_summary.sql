SELECT userid AS user_id, sessionid AS session_id, min(moment) AS started_at, max(moment) AS ended_at,
    count(*) AS requests, count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists, count(*) FILTER (page = 'Advert') AS adverts,
    first(page ORDER BY moment, page NULLS FIRST) AS entry_page,
    first(page ORDER BY moment DESC, page DESC NULLS LAST) AS exit_page
FROM (SELECT DISTINCT userid, sessionid, moment, page, artist, song FROM requests)
WHERE sessionid IS NOT NULL AND moment IS NOT NULL GROUP BY userid, sessionid
