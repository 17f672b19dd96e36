WITH texts AS (
    SELECT text, nullif(trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS plain
    FROM (
        SELECT unnest([artist, song]) AS text FROM unmatched
        UNION SELECT unnest([artist_name, title]) FROM song_catalog
    )
), played AS (
    SELECT artist, song, a.plain AS plain_artist, s.plain AS plain_song, count(*) AS plays
    FROM unmatched JOIN texts a ON a.text = artist JOIN texts s ON s.text = song GROUP BY ALL
), listed AS (
    SELECT song_id, a.plain AS plain_artist, s.plain AS plain_song
    FROM song_catalog JOIN texts a ON a.text = artist_name JOIN texts s ON s.text = title WHERE song_id IS NOT NULL
)
SELECT artist, song, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, played.plays
FROM played JOIN listed USING (plain_artist, plain_song) GROUP BY artist, song, played.plays
