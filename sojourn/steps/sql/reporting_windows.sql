SELECT seq, stop_time::DATE AS cal_date, date_trunc('month', stop_time - INTERVAL 1 MONTH)::DATE AS window_start,
    date_trunc('month', stop_time)::DATE AS window_end
FROM status_log
