SELECT * EXCLUDE (seq) FROM status_log
