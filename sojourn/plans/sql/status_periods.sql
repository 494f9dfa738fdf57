-- with: periods
SELECT seq, id, issue_key, from_status, to_status, start_rule, start_time, stop_time,
    epoch(stop_time - start_time)::BIGINT AS elapsed_seconds
FROM periods
