WITH named AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM song_catalog WHERE artist_name IS NOT NULL
    GROUP BY artist_id, artist_name ORDER BY artist_id, count(DISTINCT song_id) DESC, artist_name
), placed AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM song_catalog WHERE artist_location <> '' ORDER BY artist_id, delivered_on DESC, artist_location
), positioned AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    ORDER BY artist_id, delivered_on DESC, artist_latitude, artist_longitude
), counted AS (
    SELECT artist_id, count(DISTINCT artist_name) AS names, count(DISTINCT song_id) AS songs
    FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
)
SELECT artist_id, name, names, location, latitude, longitude, counted.songs
FROM counted LEFT JOIN named USING (artist_id) LEFT JOIN placed USING (artist_id) LEFT JOIN positioned USING (artist_id)
