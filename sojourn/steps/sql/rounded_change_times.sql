SELECT seq, stop_time, date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS rounded FROM status_log
