-- with: staging_records
SELECT line_id, file_id, cells[1] AS issue_key, moment AS stop_time, cells[3] AS author_login, cells[4] AS person_name,
    cells[5] AS from_status, cells[6] AS to_status
FROM staging_records WHERE feed = 'transitions' AND loads
