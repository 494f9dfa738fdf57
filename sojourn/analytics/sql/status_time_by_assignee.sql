-- with: assigned_spans, office_days
SELECT assignee, status, count(DISTINCT issue_key) AS n_issues,
    sum((SELECT coalesce(sum(epoch(least(till, closes) - greatest(since, opens))), 0)
         FROM office_days WHERE closes > since AND opens < till))::BIGINT AS work_seconds,
    sum(epoch(till - since))::BIGINT AS elapsed_seconds
FROM assigned_spans WHERE status <> 'Закрыто' GROUP BY assignee, status
