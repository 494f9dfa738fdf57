-- with: stays
SELECT date_trunc('month', ended)::DATE AS report_month, author_login, count(*) AS n_periods, count(DISTINCT issue_key) AS n_issues,
    count(*) FILTER (to_status = 'Выполнено') AS n_done, count(*) FILTER (to_status = 'Закрыто') AS n_closed,
    sum(work_seconds)::BIGINT AS work_seconds, rank() OVER (PARTITION BY report_month ORDER BY n_done DESC) AS done_rank
FROM stays WHERE author_login IS NOT NULL GROUP BY report_month, author_login
