-- with: staging_records
SELECT feed, line_id, file_id, reason, records_blocked, line_text FROM staging_records WHERE reason IS NOT NULL
