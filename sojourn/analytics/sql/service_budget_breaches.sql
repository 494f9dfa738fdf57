-- with: stays, office_days
WITH accrued AS (
    SELECT *, sum(epoch(least(ended, closes) - greatest(started, opens))) OVER (PARTITION BY issue_key ORDER BY move_no, day) AS used
    FROM stays JOIN office_days ON closes > started AND opens < ended
    WHERE label IN (SELECT status FROM status_classes WHERE minstr_stat = 'counted')
)
SELECT issue_key, max(used) OVER (PARTITION BY issue_key)::BIGINT AS counted_seconds, seq, from_status AS status,
    least(ended, closes) - to_seconds(used - 97200) AS breach_time
FROM accrued WHERE used >= 97200 QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY move_no, day) = 1
