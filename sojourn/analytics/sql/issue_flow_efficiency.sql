-- with: stays
SELECT issue_key,
    sum(if(kind = 'queue', work_seconds, 0))::BIGINT AS queue_seconds,
    sum(if(kind = 'active', work_seconds, 0))::BIGINT AS active_seconds,
    sum(if(kind = 'waiting', work_seconds, 0))::BIGINT AS waiting_seconds,
    sum(if(kind = 'review', work_seconds, 0))::BIGINT AS review_seconds,
    sum(if(kind IN ('queue', 'active', 'waiting', 'review'), 0, work_seconds))::BIGINT AS other_seconds,
    active_seconds / nullif(sum(work_seconds), 0) AS efficiency
FROM (SELECT *, (SELECT min(work_stat) FROM status_classes WHERE status = label) AS kind FROM stays) GROUP BY issue_key
