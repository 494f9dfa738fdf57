-- with: load_transition_csv
WITH target AS (
    SELECT DISTINCT ON (change) *, {issue_key: issue_key, stop_time: stop_time, a: from_status, b: to_status} AS change
    FROM status_log WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL ORDER BY seq DESC
), delivery AS (
    SELECT DISTINCT ON (change) *, {issue_key: issue_key, stop_time: stop_time, a: from_status, b: to_status} AS change
    FROM load_transition_csv WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL ORDER BY line_id DESC
)
SELECT coalesce(d.issue_key, t.issue_key) AS issue_key, coalesce(d.stop_time, t.stop_time) AS stop_time,
    coalesce(d.author_login, t.author_login) AS author_login, coalesce(d.person_name, t.person_name) AS person_name,
    coalesce(d.from_status, t.from_status) AS from_status, coalesce(d.to_status, t.to_status) AS to_status,
    CASE WHEN seq IS NULL THEN 'inserted'
         WHEN coalesce(d.author_login, t.author_login) IS DISTINCT FROM t.author_login
           OR coalesce(d.person_name, t.person_name) IS DISTINCT FROM t.person_name THEN 'updated'
         ELSE 'kept' END AS merge_action
FROM target AS t FULL JOIN delivery AS d ON t.change IS NOT DISTINCT FROM d.change
