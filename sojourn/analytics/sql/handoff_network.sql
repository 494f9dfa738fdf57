-- with: moves, office_days
WITH passed AS (
    SELECT issue_key, lag(author_login) OVER history AS from_login, author_login AS to_login, lag(ended) OVER history AS given, ended
    FROM moves WHERE NOT starts_with(author_login, 'robot.') WINDOW history AS (PARTITION BY issue_key ORDER BY move_no)
)
SELECT from_login, to_login, count(*) AS n_handoffs, count(DISTINCT issue_key) AS n_issues,
    sum((SELECT coalesce(sum(epoch(least(ended, closes) - greatest(given, opens))), 0)
         FROM office_days WHERE closes > given AND opens < ended))::BIGINT AS wait_seconds
FROM passed WHERE from_login <> to_login GROUP BY from_login, to_login
