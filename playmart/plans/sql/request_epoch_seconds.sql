SELECT ts, ts // 1000 AS epoch_seconds FROM app_log
