-- with: measured_periods, calendar_days, builtin_days
WITH builtin AS (
    SELECT day, day + INTERVAL 9 HOUR AS opens, day + INTERVAL 18 HOUR AS closes
    FROM calendar_days LEFT JOIN builtin_days ON cal_date = day WHERE coalesce(is_working, isodow(day) <= 5)
), compared AS (
    SELECT seq, issue_key,
        (SELECT coalesce(sum(epoch(least(greatest(stop_time, opens), closes) - least(greatest(start_time, opens), closes))), 0)
         FROM builtin WHERE day BETWEEN start_time::DATE AND stop_time::DATE)::BIGINT AS builtin_seconds,
        work_seconds AS supplied_seconds
    FROM measured_periods
)
SELECT *, supplied_seconds - builtin_seconds AS difference FROM compared WHERE difference <> 0
