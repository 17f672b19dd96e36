WITH arriving AS (
    SELECT DISTINCT ON (userid) userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM plays WHERE userid IS NOT NULL
    ORDER BY userid, ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC
), kept AS (
    SELECT DISTINCT ON (user_id) * FROM stored_users WHERE user_id IS NOT NULL
    ORDER BY user_id, level DESC, first_name DESC, last_name DESC, gender DESC
)
SELECT *, 'inserted' AS action FROM arriving ANTI JOIN kept USING (user_id)
UNION ALL SELECT *, 'updated' FROM (FROM arriving EXCEPT FROM kept) SEMI JOIN kept USING (user_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM arriving INTERSECT FROM kept)
UNION ALL SELECT *, 'unchanged' FROM kept ANTI JOIN arriving USING (user_id)
