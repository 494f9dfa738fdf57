SELECT issue_key, split_part(issue_key, '-', 1) AS project FROM tracker_issues WHERE project IN ('DESK', 'CARE')
