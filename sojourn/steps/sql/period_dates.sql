-- with: periods, calendar_days
SELECT seq, day AS cal_date FROM periods JOIN calendar_days ON day BETWEEN start_time::DATE AND stop_time::DATE
