WITH audiences AS (
    SELECT time_bucket(INTERVAL 6 HOUR, moment) - to_hours(back) AS window_start, artist,
        count(DISTINCT userid) AS listeners
    FROM plays, unnest([0, 6, 12, 18]) AS slides(back)
    WHERE userid IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY listeners DESC, artist))::INT AS position,
    artist, listeners
FROM audiences QUALIFY position <= 10
