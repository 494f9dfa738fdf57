-- with: measured_periods
SELECT seq, start_time, stop_time, work_seconds FROM measured_periods
