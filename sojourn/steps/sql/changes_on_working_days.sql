-- with: calendar_days
SELECT seq, stop_time::DATE AS cal_date, working AS is_working FROM status_log LEFT JOIN calendar_days ON day = stop_time::DATE
