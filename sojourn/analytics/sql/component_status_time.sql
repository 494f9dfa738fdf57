-- with: stays
WITH named AS (
    SELECT DISTINCT issue_key, entry.name AS name
    FROM (SELECT issue_key, unnest(fields.components) AS entry FROM tracker_issues) WHERE entry.name IS NOT NULL
)
SELECT coalesce(name, if(tracked, '(none)', '(archived)')) AS component, from_status AS status,
    count(DISTINCT issue_key) AS n_issues, count(*) AS n_periods, sum(work_seconds)::BIGINT AS work_seconds
FROM stays LEFT JOIN named USING (issue_key) LEFT JOIN (SELECT issue_key, true AS tracked FROM tracker_issues) USING (issue_key)
WHERE from_status IS NOT NULL GROUP BY ALL
