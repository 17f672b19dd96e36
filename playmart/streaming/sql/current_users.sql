SELECT DISTINCT ON (userid) userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(moment) OVER (PARTITION BY userid) AS first_seen, moment AS last_seen
FROM requests WHERE userid IS NOT NULL AND ts IS NOT NULL
ORDER BY userid, ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC
