-- with: moves, openings
WITH happenings AS (
    SELECT split_part(issue_key, '-', 1) AS project, date_trunc('week', opened)::DATE AS week_start, 'opened' AS kind FROM openings
    UNION ALL
    SELECT project, date_trunc('week', min(stop_time))::DATE, 'closed' FROM moves WHERE to_status = 'Закрыто' GROUP BY project, issue_key
), spine AS (
    SELECT project, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM happenings GROUP BY project
), counted AS (
    SELECT project, week_start, count(*) FILTER (kind = 'opened') AS n_opened, count(*) FILTER (kind = 'closed') AS n_closed
    FROM spine LEFT JOIN happenings USING (project, week_start) GROUP BY ALL
)
SELECT *, sum(n_opened - n_closed) OVER (PARTITION BY project ORDER BY week_start)::BIGINT AS balance,
    avg(n_closed) OVER (PARTITION BY project ORDER BY week_start ROWS 3 PRECEDING) AS closed_trend
FROM counted
