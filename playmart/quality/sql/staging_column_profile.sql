WITH declared AS (
    SELECT 'app_log' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (log_date) FROM app_log)
    UNION ALL
    SELECT 'song_catalog', column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (delivered_on) FROM song_catalog)
), cells AS (
    SELECT 'app_log' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM app_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT d.*, c.column_name IS NOT NULL AS is_cell, column_type = 'VARCHAR' AS is_text, strlen(value) AS bytes,
        CASE WHEN column_type = 'DOUBLE' AND value = '-0.0' THEN '0.0' ELSE value END AS value,
        CASE d.column_name WHEN 'gender' THEN 1 WHEN 'method' THEN 3 WHEN 'song_id' THEN 19 WHEN 'artist_id' THEN 20
            ELSE 256 END AS width
    FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
)
SELECT table_name, column_name,
    count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND value IS NULL) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (bytes = 0) END AS empty_count,
    CASE WHEN is_text THEN max(bytes)::INT END AS max_bytes,
    CASE WHEN is_text THEN count(*) FILTER (bytes > width) END AS over_width
FROM measured GROUP BY table_name, column_name, is_text
