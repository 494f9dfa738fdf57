-- with: issues = fullest_downloads, changes = nested_changes, creations = issue_times, report
SELECT * EXCLUDE (part) FROM report
