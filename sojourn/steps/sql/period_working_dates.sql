-- with: period_working_time
SELECT seq, n_days, first_day, last_day FROM period_working_time
