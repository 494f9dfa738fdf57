-- with: moves, openings, calendar_days
WITH spans AS (
    SELECT to_status AS status, stop_time::DATE AS since, next_time::DATE AS till FROM moves
    UNION ALL
    SELECT 'Новая', opened::DATE, (SELECT min(stop_time)::DATE FROM moves WHERE moves.issue_key = openings.issue_key) FROM openings
)
SELECT day AS cal_date, status, count(*) AS n_issues
FROM spans JOIN (FROM calendar_days WHERE day <= (SELECT max(since) FROM spans))
    ON day >= since AND day < coalesce(till, DATE '9999-12-31')
WHERE status IS NOT NULL GROUP BY ALL
