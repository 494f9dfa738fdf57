-- with: stays
WITH RECURSIVE steps AS (
    SELECT project, from_status AS status, to_status, count(*) AS n, sum(work_seconds)::DOUBLE AS spent
    FROM stays WHERE from_status <> 'Закрыто' AND to_status IS NOT NULL GROUP BY ALL
), estimates(iteration, project, status, n_periods, expected_seconds) AS (
    SELECT 0, project, status, sum(n)::BIGINT, 0::DOUBLE FROM steps GROUP BY project, status
    UNION ALL
    SELECT own.iteration + 1, own.project, own.status, own.n_periods, sum(spent + n * coalesce(ahead.expected_seconds, 0)) / own.n_periods
    FROM estimates AS own JOIN steps USING (project, status)
    LEFT JOIN estimates AS ahead ON ahead.project = own.project AND ahead.status = to_status
    WHERE own.iteration < 100 GROUP BY own.iteration, own.project, own.status, own.n_periods
)
SELECT * EXCLUDE (iteration) FROM estimates WHERE iteration = 100
