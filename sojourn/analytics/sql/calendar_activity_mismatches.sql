-- with: moves, calendar_days
WITH worked AS (
    SELECT stop_time::DATE AS day, issue_key FROM moves WHERE NOT starts_with(author_login, 'robot.')
), daily AS (
    SELECT day, date_trunc('month', day) AS month_start, working, count(DISTINCT issue_key) AS n_issues
    FROM calendar_days LEFT JOIN worked USING (day)
    WHERE day BETWEEN (SELECT min(day) FROM worked) AND (SELECT max(day) FROM worked) GROUP BY ALL
), usual AS (
    SELECT month_start, quantile_disc(n_issues, 0.5) AS usual_issues FROM daily WHERE working GROUP BY ALL
)
SELECT day AS cal_date, if(working, 'quiet_working_day', 'busy_day_off') AS finding, n_issues, usual_issues
FROM daily JOIN usual USING (month_start)
WHERE usual_issues >= 5 AND if(working, n_issues < usual_issues / 3, n_issues > usual_issues / 2)
