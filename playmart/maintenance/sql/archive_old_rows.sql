WITH stored AS (
    SELECT 'staging_events' AS table_name, utc_day, if(log_date < DATE '2024-12-15', 1, 2) AS arrives,
        [DATE '2024-12-15', DATE '2025-01-10'] AS cutoffs
    FROM requests
    UNION ALL
    SELECT 'songplays', start_time::DATE, 1, [DATE '2024-10-22', DATE '2024-10-29'] FROM stored_songplays
), moves AS (
    SELECT table_name, arrives, strftime(utc_day, '%Y-%m') AS month,
        CASE WHEN arrives = 1 AND utc_day < cutoffs[1] THEN 1 WHEN utc_day < cutoffs[2] THEN 2 ELSE 9 END AS leaves,
        if(table_name = 'staging_events' AND month = '2024-12', 3, 9) AS comes_back
    FROM stored
)
SELECT step_no::INT AS step_no, table_name, month,
    count(*) FILTER (step_no < leaves OR step_no >= comes_back) AS rows_live,
    count(*) FILTER (step_no >= leaves AND step_no < comes_back) AS rows_archived,
    count(*) FILTER (step_no IN (leaves, comes_back)) AS rows_moved
FROM moves JOIN range(1, 4) AS steps(step_no) ON step_no >= arrives
GROUP BY ALL
