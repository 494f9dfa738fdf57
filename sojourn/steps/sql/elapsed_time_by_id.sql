-- with: status_periods
SELECT id, issue_key, elapsed_seconds FROM status_periods
