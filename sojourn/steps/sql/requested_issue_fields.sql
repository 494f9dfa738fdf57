SELECT issue_key, fields.created, fields.resolutiondate, fields.summary, fields.customfield_1, fields.customfield_2,
    fields.customfield_3, fields.customfield_4, fields.customfield_5, fields.customfield_6, fields.customfield_7,
    fields.status.name AS status_name, fields.reporter.key AS reporter_key,
    coalesce(array_to_string([entry.name FOR entry IN fields.components], ','), '') AS components,
    coalesce(len(changelog.histories), 0) AS n_histories
FROM tracker_issues
