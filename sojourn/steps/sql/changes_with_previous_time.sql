SELECT seq, issue_key, stop_time,
    if(issue_key IS NULL, NULL, lag(stop_time) OVER (PARTITION BY issue_key ORDER BY stop_time NULLS LAST, seq)) AS previous_stop
FROM status_log
