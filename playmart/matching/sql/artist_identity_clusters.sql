WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL
), reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id FROM reachable r JOIN named a ON a.artist_id = r.other_id JOIN named b USING (name)
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY artist_id
