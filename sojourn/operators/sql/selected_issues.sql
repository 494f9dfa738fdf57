-- The default selection. The checks stay far below its cap on the number of issues.
-- with: closed_in_april
SELECT * FROM closed_in_april
WHERE split_part(issue_key, '-', 1) IN ('DESK', 'CARE') AND fields.issuetype.name <> 'Sub-task'
    AND NOT coalesce(list_contains(fields.labels, 'test'), false)
