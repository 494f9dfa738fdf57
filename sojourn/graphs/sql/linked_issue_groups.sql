-- with: items
WITH RECURSIVE links AS (
    SELECT issue_key, new_value AS other FROM items WHERE field_name = 'Link' AND new_value IS NOT NULL
    EXCEPT ALL SELECT issue_key, old_value FROM items WHERE field_name = 'Link'
), both_ways AS (
    SELECT issue_key, other FROM links UNION SELECT other, issue_key FROM links
), reachable(issue_key, other) AS (
    SELECT issue_key, issue_key FROM (SELECT issue_key FROM tracker_issues UNION SELECT other FROM links)
    UNION SELECT r.issue_key, b.other FROM reachable AS r JOIN both_ways AS b ON b.issue_key = r.other
)
SELECT issue_key, issue_key IN (SELECT issue_key FROM tracker_issues) AS in_tracker, min(other) AS group_key, count(*) AS group_size
FROM reachable GROUP BY issue_key
