-- with: issues = selected_issues, changes = nested_changes, creations = issue_times, report
SELECT 'full_result_april_2023' AS table_name, * EXCLUDE (part) FROM report
