-- with: moves
WITH marked AS (
    SELECT *, stop_time <= lag(stop_time) OVER (PARTITION BY author_login ORDER BY stop_time, seq) + INTERVAL 30 MINUTE AS continues
    FROM moves WHERE author_login IS NOT NULL
), series AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY author_login ORDER BY stop_time, seq) AS sitting FROM marked
)
SELECT author_login, min(stop_time) AS started_at, max(stop_time) AS ended_at, count(*) AS n_changes,
    count(DISTINCT issue_key) AS n_issues
FROM series GROUP BY author_login, sitting
