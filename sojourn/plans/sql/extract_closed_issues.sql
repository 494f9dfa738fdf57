-- with: issues = selected_issues, issue_times
SELECT issue_key, row_number() OVER (ORDER BY create_date NULLS LAST, issue_key) AS age_rank, create_date AS created,
    fields.status.name AS status_name, fields.summary AS summary, fields.reporter.key AS reporter_key,
    coalesce(len(fields.components), 0) AS n_components, coalesce(len(changelog.histories), 0) AS n_histories
FROM issue_times
