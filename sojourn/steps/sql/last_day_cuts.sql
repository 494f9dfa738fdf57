-- with: period_working_time
SELECT seq, stop_time, last_day, last_cut FROM period_working_time
