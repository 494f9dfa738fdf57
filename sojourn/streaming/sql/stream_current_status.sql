SELECT issue_key, to_status AS status, stop_time AS since, seq, author_login,
    to_status IS NOT DISTINCT FROM 'Закрыто' AS is_closed, min(stop_time) OVER (PARTITION BY issue_key) AS first_change
FROM status_log WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY stop_time DESC, seq DESC) = 1
