-- with: periods = legacy_periods, report
SELECT report.* EXCLUDE (part), start_rule = 'previous' AND id > 1 AND NOT same_issue AS borrowed_start
FROM report JOIN periods USING (id)
