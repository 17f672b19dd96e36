WITH placed AS (
    SELECT DISTINCT ON (artist_id) artist_id, radians(artist_latitude) AS north, radians(artist_longitude) AS east
    FROM song_catalog WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    ORDER BY artist_id, delivered_on DESC, artist_latitude, artist_longitude
), distances AS (
    SELECT a.artist_id, b.artist_id AS neighbor_id, CAST(2 * 6371000 * asin(sqrt(least(1,
        sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    ))) AS BIGINT) AS distance_m
    FROM placed a JOIN placed b ON a.artist_id <> b.artist_id AND b.north BETWEEN a.north - 0.01 AND a.north + 0.01
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY distance_m, neighbor_id))::INT AS position,
    neighbor_id, distance_m
FROM distances WHERE distance_m <= 50000 QUALIFY position <= 5
