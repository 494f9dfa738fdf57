-- with: issues = downloads, nested_changes
SELECT issue_key, stop_time, author_login, person_name, from_status, to_status, min(fetched_at) AS first_fetched_at
FROM nested_changes WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL GROUP BY ALL
