-- with: moves, openings, office_days
WITH states AS (
    SELECT DISTINCT ON (issue_key) * FROM (
        SELECT issue_key, to_status AS status, ended AS since, author_login AS last_author, move_no
        FROM moves WHERE stop_time < TIMESTAMP '2023-05-01'
        UNION ALL SELECT issue_key, 'Новая', created, NULL, 0 FROM openings WHERE opened < TIMESTAMP '2023-05-01'
    ) ORDER BY move_no DESC
)
SELECT * EXCLUDE (move_no), epoch(TIMESTAMP '2023-05-01' - since)::BIGINT AS elapsed_seconds,
    (SELECT coalesce(sum(epoch(closes - greatest(since, opens))), 0)::BIGINT
     FROM office_days WHERE closes > since AND day < DATE '2023-05-01') AS work_seconds
FROM states WHERE status IS DISTINCT FROM 'Закрыто'
