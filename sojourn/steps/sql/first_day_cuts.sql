-- with: period_working_time
SELECT seq, start_time, first_day, first_cut FROM period_working_time
