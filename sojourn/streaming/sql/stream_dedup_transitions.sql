SELECT DISTINCT * EXCLUDE (seq) FROM status_log WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL
