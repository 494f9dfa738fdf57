-- with: issues = downloads, issue_times
SELECT issue_key, fields.created AS created_text, date_trunc('second', create_date + INTERVAL 500 MILLISECOND) AS create_date
FROM issue_times
