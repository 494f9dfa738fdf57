-- with: builtin_days
SELECT seq, cal_date, is_working FROM status_log JOIN builtin_days ON stop_time::DATE = cal_date
