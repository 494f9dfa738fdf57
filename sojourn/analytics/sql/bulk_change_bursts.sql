-- with: moves
WITH marked AS (
    SELECT *, stop_time <= lag(stop_time) OVER (PARTITION BY author_login, to_status ORDER BY stop_time, seq)
        + INTERVAL 60 SECOND AS continues
    FROM moves WHERE author_login IS NOT NULL AND to_status IS NOT NULL
), series AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY author_login, to_status ORDER BY stop_time, seq) AS burst FROM marked
)
SELECT author_login, to_status, min(stop_time) AS started_at, max(stop_time) AS ended_at, count(*) AS n_moves,
    count(DISTINCT issue_key) AS n_issues, count(DISTINCT project) AS n_projects
FROM series GROUP BY author_login, to_status, burst HAVING n_issues >= 5
