-- with: periods, office_days
SELECT *, epoch(stop_time - start_time)::BIGINT AS elapsed_seconds,
    (SELECT coalesce(sum(epoch(least(greatest(stop_time, opens), closes) - least(greatest(start_time, opens), closes))), 0)
     FROM office_days WHERE day BETWEEN start_time::DATE AND stop_time::DATE)::BIGINT AS work_seconds
FROM periods
