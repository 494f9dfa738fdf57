-- with: periods, office_days
SELECT seq, issue_key, from_status, day AS work_date, isodow(day)::INT AS iso_weekday,
    if(day IS NULL, 0, greatest(epoch(least(stop_time, closes) - greatest(start_time, opens)), 0))::BIGINT AS day_seconds
FROM periods LEFT JOIN office_days ON day BETWEEN start_time::DATE AND stop_time::DATE
