-- with: staging_records
SELECT line_id, file_id, cells[1] AS issue_key, date_trunc('second', moment + INTERVAL 500 MILLISECOND) AS create_date
FROM staging_records WHERE feed = 'creations' AND loads
