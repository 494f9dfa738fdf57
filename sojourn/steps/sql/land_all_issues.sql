SELECT issue_key, fields.created AS created_text, fields.summary AS summary, coalesce(len(changelog.histories), 0) AS n_histories
FROM tracker_issues
