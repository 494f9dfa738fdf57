-- with: status_periods
SELECT seq, start_time, stop_time, elapsed_seconds FROM status_periods
