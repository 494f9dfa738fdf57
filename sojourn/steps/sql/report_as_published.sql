-- with: report
SELECT id, issue_key, person_name, start_time, status, stop_time, return_check, close_date::VARCHAR AS close_date,
    to_seconds(work_seconds)::VARCHAR AS wrk_t_minstr, minstr_stat, to_seconds(elapsed_seconds)::VARCHAR AS wrk_t_all, work_stat
FROM report
