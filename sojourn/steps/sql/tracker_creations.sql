-- with: issue_times
SELECT issue_key, date_trunc('second', create_date + INTERVAL 500 MILLISECOND) AS create_date FROM issue_times
