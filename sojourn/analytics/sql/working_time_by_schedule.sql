-- with: stays, calendar_days
WITH long_days AS (
    SELECT day + INTERVAL 450 MINUTE AS opens, day + INTERVAL 22 HOUR AS closes
    FROM calendar_days WHERE coalesce(override, isodow(day) <= 6)
), measured AS (
    SELECT issue_key, 'office' AS schedule_name, work_seconds FROM stays
    UNION ALL SELECT issue_key, 'always', elapsed_seconds FROM stays
    UNION ALL SELECT issue_key, 'extended',
        (SELECT coalesce(sum(epoch(least(ended, closes) - greatest(started, opens))), 0)::BIGINT
         FROM long_days WHERE closes > started AND opens < ended)
    FROM stays
)
SELECT issue_key, schedule_name, sum(work_seconds)::BIGINT AS work_seconds FROM measured GROUP BY ALL
