-- with: measured_periods, office_days
SELECT seq, start_time, stop_time, count(day) AS n_days, min(day) AS first_day, max(day) AS last_day,
    if(n_days = 0, 0, least(greatest(epoch(start_time - min(opens)), 0), 32400))::BIGINT AS first_cut,
    if(n_days = 0, 0, least(greatest(epoch(max(closes) - stop_time), 0), 32400))::BIGINT AS last_cut,
    work_seconds
FROM measured_periods LEFT JOIN office_days ON day BETWEEN start_time::DATE AND stop_time::DATE
GROUP BY seq, start_time, stop_time, work_seconds
