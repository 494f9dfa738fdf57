-- with: calendar_days
WITH seen AS (
    SELECT cal_date FROM calendar_overrides
    UNION SELECT stop_time::DATE FROM status_log UNION SELECT create_date::DATE FROM issue_creations
)
SELECT day AS cal_date, isodow(day)::INT AS iso_weekday, working AS is_working, working <> (isodow(day) <= 5) AS overridden,
    (sum(working::INT) OVER (ORDER BY day) - working::INT)::BIGINT AS working_days_before,
    (SELECT min(later.day) FROM calendar_days AS later WHERE later.working AND later.day > d.day) AS next_working_date
FROM calendar_days AS d WHERE day BETWEEN (SELECT min(seen.cal_date) FROM seen) AND (SELECT max(seen.cal_date) FROM seen)
