SELECT seq, strftime(stop_time + INTERVAL 500 MILLISECOND, '%Y-%m-%d %H:%M:%S') AS stop_text FROM status_log
