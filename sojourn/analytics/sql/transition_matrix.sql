-- with: moves
SELECT project, from_status, to_status, count(*) AS n_moves, count(DISTINCT issue_key) AS n_issues,
    count(DISTINCT author_login) AS n_authors, n_moves / sum(n_moves) OVER (PARTITION BY project, from_status) AS probability
FROM moves WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY project, from_status, to_status
