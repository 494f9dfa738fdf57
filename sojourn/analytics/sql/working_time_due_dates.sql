-- with: openings, office_days
WITH accrued AS (
    SELECT *, sum(epoch(closes - greatest(created, opens))) OVER (PARTITION BY issue_key ORDER BY day) AS used
    FROM openings JOIN office_days ON closes > created AND opens < created + INTERVAL 60 DAY
)
SELECT issue_key, created, arg_min(closes - to_seconds(used - 14400), day) FILTER (used >= 14400) AS respond_by,
    arg_min(closes - to_seconds(used - 97200), day) FILTER (used >= 97200) AS resolve_by
FROM accrued GROUP BY ALL
