-- with: openings
WITH fates AS (
    SELECT split_part(issue_key, '-', 1) AS project, opened,
        (SELECT min(stop_time) FROM status_log AS l WHERE l.issue_key = o.issue_key AND to_status = 'Закрыто'
            AND stop_time >= opened AND stop_time < TIMESTAMP '2023-05-15') AS closed
    FROM openings AS o WHERE opened < TIMESTAMP '2023-05-15'
), ages AS (
    SELECT project, coalesce(closed::DATE, DATE '2023-05-15') - opened::DATE AS age_days,
        sum(count(*)) OVER (PARTITION BY project ORDER BY age_days DESC)::BIGINT AS n_at_risk,
        count(closed) AS n_closed, count(*) - count(closed) AS n_censored
    FROM fates GROUP BY project, age_days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY project ORDER BY age_days) AS survival FROM ages
