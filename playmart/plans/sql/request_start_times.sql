SELECT ts, make_timestamp(ts // 1000 * 1000000) AS start_time FROM app_log
