-- with: items, issue_times, office_days
WITH numbered AS (
    SELECT *, row_number() OVER timeline AS period_no, lead(changed_at, 1, TIMESTAMP '2023-05-15') OVER timeline AS till
    FROM items WHERE field_name IN ('assignee', 'priority') AND changed_at < TIMESTAMP '2023-05-15'
    WINDOW timeline AS (PARTITION BY issue_key, field_name ORDER BY changed_at, history_no, item_no)
), held AS (
    SELECT issue_key, field_name, period_no, new_value AS field_value, changed_at AS since, till FROM numbered
    UNION ALL
    SELECT issue_key, field_name, 0, old_value, create_date, changed_at
    FROM numbered JOIN issue_times USING (issue_key) WHERE period_no = 1 AND create_date <= changed_at
), rounded AS (
    SELECT * EXCLUDE (since, till), date_trunc('second', since + INTERVAL 500 MILLISECOND) AS start_time,
        date_trunc('second', till + INTERVAL 500 MILLISECOND) AS stop_time
    FROM held
)
SELECT *, (SELECT coalesce(sum(epoch(least(stop_time, closes) - greatest(start_time, opens))), 0)::BIGINT
           FROM office_days WHERE closes > start_time AND opens < stop_time) AS work_seconds
FROM rounded
