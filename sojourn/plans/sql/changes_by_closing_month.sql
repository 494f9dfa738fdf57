SELECT * FROM status_log JOIN (
    SELECT DISTINCT issue_key, date_trunc('month', stop_time)::DATE AS part FROM status_log
    WHERE to_status = 'Закрыто' AND stop_time IS NOT NULL
) USING (issue_key)
