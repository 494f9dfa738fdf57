-- with: moves, office_days
WITH paired AS (
    SELECT r.issue_key, row_number() OVER (PARTITION BY r.issue_key ORDER BY r.move_no) AS return_no,
        r.ended AS returned_at, e.ended AS ended_at, e.to_status AS outcome, e.move_no - r.move_no AS n_moves
    FROM (FROM moves WHERE from_status = 'Выполнено' AND to_status = 'Возвращено') AS r
    ASOF LEFT JOIN (FROM moves WHERE to_status IN ('Выполнено', 'Закрыто')) AS e ON e.issue_key = r.issue_key AND r.move_no < e.move_no
)
SELECT *, if(ended_at IS NULL, NULL, (SELECT coalesce(sum(epoch(least(ended_at, closes) - greatest(returned_at, opens))), 0)::BIGINT
    FROM office_days WHERE closes > returned_at AND opens < ended_at)) AS work_seconds
FROM paired
