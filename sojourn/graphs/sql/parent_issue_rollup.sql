-- with: issue_times, office_days
WITH RECURSIVE rounded AS (
    SELECT issue_key, (SELECT p.issue_key FROM tracker_issues AS p WHERE p.issue_key = i.fields.customfield_1) AS parent,
        date_trunc('second', create_date + INTERVAL 500 MILLISECOND) AS since,
        date_trunc('second', resolved + INTERVAL 500 MILLISECOND) AS till
    FROM issue_times AS i
), nodes AS (
    SELECT *, (SELECT coalesce(sum(greatest(epoch(least(till, closes) - greatest(since, opens)), 0)), 0)::BIGINT
               FROM office_days WHERE closes > since AND opens < till) AS own_seconds
    FROM rounded
), lineages(issue_key, own_seconds, lineage) AS (
    SELECT issue_key, own_seconds, [issue_key] FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.issue_key, n.own_seconds, list_append(lineage, n.issue_key) FROM lineages AS l JOIN nodes AS n ON n.parent = l.issue_key
), subtrees AS (
    SELECT issue_key, count(*) - 1 AS n_descendants, sum(own_seconds)::BIGINT AS tree_seconds
    FROM (SELECT unnest(lineage) AS issue_key, own_seconds FROM lineages) GROUP BY issue_key
)
SELECT issue_key, nodes.own_seconds, lineage[1] AS root_key, len(lineage) - 1 AS depth, n_descendants, tree_seconds
FROM nodes LEFT JOIN lineages USING (issue_key) LEFT JOIN subtrees USING (issue_key)
