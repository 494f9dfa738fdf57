-- with: moves
WITH spans AS (
    SELECT to_status AS status, stop_time, next_time FROM moves WHERE to_status IS NOT NULL AND next_time IS DISTINCT FROM stop_time
), ticks AS (
    SELECT status, stop_time AS moment, 1 AS change FROM spans
    UNION ALL SELECT status, next_time, -1 FROM spans WHERE next_time IS NOT NULL
    UNION ALL SELECT status, date_trunc('month', stop_time), 0 FROM spans
), loads AS (
    SELECT *, sum(change) OVER (PARTITION BY status ORDER BY moment)::BIGINT AS present FROM ticks
)
SELECT status, date_trunc('month', moment)::DATE AS report_month, max(present) AS peak_load,
    first(moment ORDER BY present DESC, moment) AS peak_time
FROM loads WHERE change >= 0 GROUP BY status, report_month
