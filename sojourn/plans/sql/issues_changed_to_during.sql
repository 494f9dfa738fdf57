SELECT * FROM status_log WHERE issue_key IN (
    SELECT issue_key FROM status_log WHERE to_status = 'Закрыто' AND date_trunc('month', stop_time) = DATE '2023-04-01'
)
