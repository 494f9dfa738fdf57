-- with: moves
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY issue_key, to_status ORDER BY move_no) AS visit FROM moves WHERE to_status IS NOT NULL
), travelled AS (
    SELECT string_agg(to_status, ' > ' ORDER BY move_no) FILTER (visit = 1) AS route, max(visit) AS visits, count(*) AS n
    FROM entries GROUP BY issue_key
)
SELECT route, count(*) AS n_issues, count(*) FILTER (visits > 1) AS n_looping, sum(n)::BIGINT AS n_moves,
    row_number() OVER by_use AS route_rank, sum(n_issues) OVER by_use / sum(n_issues) OVER () AS coverage
FROM travelled GROUP BY route WINDOW by_use AS (ORDER BY count(*) DESC, route)
