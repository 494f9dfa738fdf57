-- The times during which an issue had one status and one known assignee.
-- with: items
WITH held AS (
    SELECT issue_key, field_name, new_value, date_trunc('second', changed_at + INTERVAL 500 MILLISECOND) AS since,
        least(lead(since) OVER (PARTITION BY issue_key, field_name ORDER BY changed_at, history_no, item_no),
              TIMESTAMP '2023-05-15') AS till
    FROM items WHERE changed_at IS NOT NULL
), together AS (
    SELECT issue_key, a.new_value AS assignee, s.new_value AS status, greatest(a.since, s.since) AS since, least(a.till, s.till) AS till
    FROM held AS a JOIN held AS s USING (issue_key) WHERE a.field_name = 'assignee' AND s.field_name = 'status'
)
SELECT * FROM together WHERE since < till AND assignee IS NOT NULL
