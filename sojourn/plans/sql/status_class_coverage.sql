WITH used AS (
    SELECT from_status || ' - ' || to_status AS status, count(*) AS n, count(DISTINCT issue_key) AS keys, max(stop_time) AS last_seen
    FROM status_log GROUP BY ALL
), defined AS (
    SELECT status, count(*) AS n, count(DISTINCT (minstr_stat, work_stat)) AS versions FROM status_classes GROUP BY ALL
)
SELECT status, coalesce(used.n, 0) AS n_log_rows, coalesce(keys, 0) AS n_issues, last_seen, coalesce(defined.n, 0) AS n_class_rows,
    CASE WHEN defined.n IS NULL THEN 'unmapped' WHEN used.n IS NULL THEN 'unused' WHEN versions > 1 THEN 'conflicting'
         WHEN defined.n > 1 THEN 'repeated' ELSE 'ok' END AS finding
FROM used FULL JOIN defined USING (status) WHERE status IS NOT NULL
