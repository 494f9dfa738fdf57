-- with: fullest_downloads
SELECT issue_key,
    CASE WHEN t.issue_key IS NULL THEN 'inserted'
         WHEN d.n_histories > coalesce(len(t.changelog.histories), 0) THEN 'updated' ELSE 'kept' END AS merge_action,
    if(merge_action = 'kept', NULL, d.response_id) AS response_id,
    if(merge_action = 'kept', coalesce(len(t.changelog.histories), 0), d.n_histories) AS n_histories,
    if(merge_action = 'kept', t.fields.status.name, d.fields.status.name) AS status_name,
    if(merge_action = 'kept', t.fields.summary, d.fields.summary) AS summary,
    t.fields.issuetype.name AS issue_type
FROM tracker_issues AS t FULL JOIN fullest_downloads AS d USING (issue_key)
