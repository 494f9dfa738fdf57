-- with: moves, openings, office_days
WITH milestones AS (
    SELECT issue_key, created, min(ended) FILTER (to_status <> 'Новая') AS first_response,
        min(ended) FILTER (to_status = 'Выполнено') AS first_done, max(ended) FILTER (to_status = 'Закрыто') AS last_closed,
        count(*) FILTER (from_status = 'Выполнено' AND to_status = 'Возвращено') AS n_returns,
        count(*) FILTER (from_status = 'Закрыто' AND to_status <> 'Закрыто') AS n_reopens
    FROM moves FULL JOIN openings USING (issue_key) GROUP BY ALL
)
SELECT *,
    if(created <= first_response, (SELECT coalesce(sum(epoch(least(first_response, closes) - greatest(created, opens))), 0)::BIGINT
        FROM office_days WHERE closes > created AND opens < first_response), NULL) AS response_seconds,
    if(created <= last_closed, (SELECT coalesce(sum(epoch(least(last_closed, closes) - greatest(created, opens))), 0)::BIGINT
        FROM office_days WHERE closes > created AND opens < last_closed), NULL) AS lead_seconds
FROM milestones
