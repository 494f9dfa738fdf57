SELECT seq, stop_time::DATE AS cal_date, isodow(stop_time)::INT AS iso_weekday FROM status_log
