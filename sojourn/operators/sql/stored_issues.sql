SELECT * FROM tracker_issues
