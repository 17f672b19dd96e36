SELECT userid, max(ts) AS ts FROM app_log GROUP BY ALL
