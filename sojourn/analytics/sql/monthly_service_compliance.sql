-- with: moves, service_budget_breaches
WITH closed AS (
    SELECT issue_key, project, date_trunc('month', max(stop_time))::DATE AS report_month
    FROM moves WHERE to_status = 'Закрыто' GROUP BY issue_key, project
), monthly AS (
    SELECT project, report_month, count(*) AS n_closed, count(breach_time) AS n_breached, 1 - n_breached / n_closed AS compliance
    FROM closed LEFT JOIN service_budget_breaches USING (issue_key) GROUP BY project, report_month
)
SELECT m.*, earlier.compliance AS previous_compliance
FROM monthly AS m LEFT JOIN monthly AS earlier
    ON earlier.project = m.project AND earlier.report_month + INTERVAL 1 MONTH = m.report_month
