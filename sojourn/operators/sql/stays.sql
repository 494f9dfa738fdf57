-- with: moves, openings, office_days
SELECT *, epoch(ended - started)::BIGINT AS elapsed_seconds,
    (SELECT coalesce(sum(epoch(least(ended, closes) - greatest(started, opens))), 0)::BIGINT
     FROM office_days WHERE closes > started AND opens < ended) AS work_seconds
FROM (
    SELECT moves.*, from_status || ' - ' || to_status AS label,
        CASE WHEN from_status IS DISTINCT FROM 'Новая' OR to_status IS NULL
             THEN lag(ended) OVER (PARTITION BY issue_key ORDER BY move_no)
             WHEN to_status = 'Новая' THEN ended ELSE created END AS started
    FROM moves LEFT JOIN openings USING (issue_key)
)
WHERE started <= ended
