WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT artist_id, userid FROM play_songs) WHERE COLUMNS(*) IS NOT NULL
), pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_id, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audience a JOIN audience b ON a.userid = b.userid AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size HAVING count(*) >= 3
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, similar_id))::INT AS position,
    similar_id, shared, jaccard
FROM pairs QUALIFY position <= 10
