WITH instants AS (
    SELECT userid AS user_id, moment, max(level) AS level
    FROM requests WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, level, moment AS valid_from,
    lead(moment) OVER in_order AS valid_to, lead(moment) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY moment)
