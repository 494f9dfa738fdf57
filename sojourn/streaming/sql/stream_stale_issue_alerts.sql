-- with: moves
SELECT seq, issue_key, to_status AS status, stop_time + INTERVAL 168 HOUR AS alert_time, next_time AS cleared_at
FROM moves WHERE to_status <> 'Закрыто' AND coalesce(next_time, (SELECT max(stop_time) FROM moves)) > alert_time
