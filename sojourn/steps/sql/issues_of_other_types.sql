SELECT issue_key, fields.issuetype.name AS issue_type FROM tracker_issues WHERE issue_type <> 'Sub-task'
