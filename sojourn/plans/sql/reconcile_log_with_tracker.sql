-- with: nested_changes
WITH logged AS (SELECT issue_key, stop_time, from_status, to_status FROM status_log WHERE stop_time IS NOT NULL),
tracked AS (SELECT issue_key, stop_time, from_status, to_status FROM nested_changes WHERE stop_time IS NOT NULL),
sides AS (
    SELECT *, 'both' AS side FROM (FROM logged INTERSECT FROM tracked)
    UNION ALL SELECT *, 'tracker' FROM (FROM tracked EXCEPT FROM logged)
    UNION ALL SELECT *, 'log' FROM (FROM logged EXCEPT FROM tracked)
)
SELECT issue_key, count(*) FILTER (side = 'both') AS n_both, count(*) FILTER (side = 'tracker') AS n_tracker_only,
    count(*) FILTER (side = 'log') AS n_log_only, min(stop_time) FILTER (side <> 'both') AS first_difference
FROM tracker_issues LEFT JOIN sides USING (issue_key) GROUP BY issue_key
