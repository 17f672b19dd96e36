WITH counts AS (
    SELECT location, artist_id, count(*) AS plays FROM facts
    WHERE location IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::INT AS position,
    artist_id, plays, plays / sum(plays) OVER (PARTITION BY location) AS share,
    share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM counts QUALIFY position <= 5
