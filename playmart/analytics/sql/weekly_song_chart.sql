WITH weekly AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
        count(DISTINCT user_id) AS listeners
    FROM facts WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
), chart AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS position
    FROM weekly QUALIFY position <= 40
)
SELECT week_start, position, song_id, plays, listeners,
    (SELECT position FROM chart p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_position,
    (SELECT count(*) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
