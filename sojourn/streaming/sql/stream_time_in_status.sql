-- with: stays
SELECT seq, issue_key, from_status, to_status, started AS start_time, ended AS stop_time, work_seconds, elapsed_seconds FROM stays
