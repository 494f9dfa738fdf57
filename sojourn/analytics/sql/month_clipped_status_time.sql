-- with: stays, calendar_days, office_days
WITH pieces AS (
    SELECT day AS report_month, from_status AS status, started < day AS carried_in,
        greatest(started, day) AS since, least(ended, day + INTERVAL 1 MONTH) AS till
    FROM stays JOIN calendar_days ON day < ended AND day + INTERVAL 1 MONTH > started
    WHERE dayofmonth(day) = 1 AND from_status IS NOT NULL AND started < ended
)
SELECT report_month, status, count(*) AS n_pieces, count(*) FILTER (carried_in) AS n_carried_in,
    sum((SELECT coalesce(sum(epoch(least(till, closes) - greatest(since, opens))), 0)
         FROM office_days WHERE closes > since AND opens < till))::BIGINT AS work_seconds,
    sum(epoch(till - since))::BIGINT AS elapsed_seconds
FROM pieces GROUP BY report_month, status
