SELECT issue_key, coalesce(array_to_string(fields.labels, ','), '') AS labels
FROM tracker_issues WHERE NOT coalesce(list_contains(fields.labels, 'test'), false)
