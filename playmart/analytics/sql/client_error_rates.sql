WITH agents AS (
    SELECT userid, status, replace(useragent, '"', '') AS agent
    FROM (SELECT DISTINCT userid, sessionid, ts, page, status, useragent FROM app_log)
)
SELECT split_part(agent, '/', 1) AS product,
    CASE WHEN contains(agent, '(') THEN regexp_split_to_array(agent[instr(agent, '(') + 1:], '[ ;)]')[1]
    END AS platform,
    count(*) AS requests, count(*) FILTER (status >= 400) AS errors, errors / count(*) AS error_rate,
    count(DISTINCT userid) FILTER (status >= 400) AS affected_listeners
FROM agents GROUP BY 1, 2
