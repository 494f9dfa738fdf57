SELECT seq, issue_key, stop_time, row_number() OVER (ORDER BY issue_key NULLS LAST, stop_time NULLS LAST, seq) AS id FROM status_log
