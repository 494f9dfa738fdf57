-- with: issue_lead_times
WITH queued AS (
    SELECT issue_key, split_part(issue_key, '-', 1) AS project, coalesce(priority, '(none)') AS priority, created, first_response
    FROM issue_lead_times LEFT JOIN issue_register USING (issue_key) WHERE created <= coalesce(first_response, created)
), overtakings AS (
    SELECT older.issue_key AS overtaken, newer.issue_key AS overtaker
    FROM queued AS older JOIN queued AS newer USING (project, priority)
    WHERE newer.created > older.created AND newer.first_response < coalesce(older.first_response, 'infinity')
)
SELECT *, (SELECT count(*) FROM overtakings WHERE overtaken = issue_key) AS n_overtaken_by,
    (SELECT count(*) FROM overtakings WHERE overtaker = issue_key) AS n_overtakes
FROM queued
