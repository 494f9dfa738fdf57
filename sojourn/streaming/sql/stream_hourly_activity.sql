-- with: office_days
SELECT *, EXISTS (FROM office_days WHERE day = hour_start::DATE AND hour_start >= opens AND hour_start < closes) AS in_working_time
FROM (
    SELECT split_part(issue_key, '-', 1) AS project, date_trunc('hour', stop_time) AS hour_start, count(*) AS n_changes,
        count(*) FILTER (to_status = 'Закрыто') AS n_closings, count(*) FILTER (starts_with(author_login, 'robot.')) AS n_automated
    FROM status_log WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL GROUP BY ALL
)
