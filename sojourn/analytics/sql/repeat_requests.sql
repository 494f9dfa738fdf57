-- with: issue_times
WITH requests AS (
    SELECT issue_key, fields.reporter.key AS reporter_key, fields.components[1].name AS component, create_date, resolved FROM issue_times
)
SELECT b.issue_key, reporter_key, component, count(*) AS n_predecessors,
    first(a.issue_key ORDER BY a.resolved DESC, a.issue_key) AS previous_key, max(a.resolved) AS previous_resolved
FROM requests AS a JOIN requests AS b USING (reporter_key, component)
WHERE a.create_date < b.create_date AND b.create_date BETWEEN a.resolved AND a.resolved + INTERVAL 168 HOUR
GROUP BY b.issue_key, reporter_key, component
