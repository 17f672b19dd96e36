WITH judged AS (
    SELECT utc_day AS play_date, artist IS NULL OR song IS NULL AS lacks_text,
        EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist) AS knows_artist,
        (SELECT count(DISTINCT (song_id, artist_id)) FROM song_catalog c
            WHERE c.artist_name = p.artist AND c.title = p.song) AS matches
    FROM plays p
)
SELECT play_date, count(*) AS plays,
    count(*) FILTER (lacks_text) AS missing_text,
    count(*) FILTER (NOT lacks_text AND NOT knows_artist) AS unknown_artist,
    count(*) FILTER (NOT lacks_text AND knows_artist AND matches = 0) AS unknown_title,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    (SELECT count(*) FROM facts WHERE start_time::DATE IS NOT DISTINCT FROM play_date) AS facts
FROM judged GROUP BY play_date
