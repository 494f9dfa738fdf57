SELECT seq, from_status || ' - ' || to_status AS status FROM status_log
