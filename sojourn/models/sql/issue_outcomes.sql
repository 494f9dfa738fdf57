-- What the predictions are measured against: each issue's first completion, its working hours, and whether it came back.
-- with: nested_changes, issue_times, office_days
WITH outcomes AS (
    SELECT issue_key, date_trunc('second', create_date + INTERVAL 500 MILLISECOND) AS created,
        min(stop_time) FILTER (to_status = 'Выполнено') AS first_done,
        date_trunc('second', first_done + INTERVAL 500 MILLISECOND) AS done,
        count(*) FILTER (from_status = 'Выполнено' AND to_status = 'Возвращено' AND stop_time IS NOT NULL) > 0 AS returned
    FROM issue_times LEFT JOIN nested_changes USING (issue_key) GROUP BY issue_key, create_date
)
SELECT *, if(created <= done, (SELECT coalesce(sum(epoch(least(done, closes) - greatest(created, opens))), 0) / 3600
    FROM office_days WHERE closes > created AND opens < done), NULL) AS actual_hours
FROM outcomes
