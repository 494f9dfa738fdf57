-- with: changes = log_before_and_after_delivery, measured_periods
SELECT if(n.seq.delivery = 1, 'added', 'restated') AS change_kind, n.seq.source_id AS source_id, n.issue_key, n.stop_time,
    o.start_time AS old_start, n.start_time AS new_start, o.work_seconds AS old_work_seconds, n.work_seconds AS new_work_seconds
FROM (FROM measured_periods WHERE part = 'new') AS n LEFT JOIN (FROM measured_periods WHERE part = 'old') AS o ON o.seq = n.seq
WHERE o.id IS NULL OR o.start_time IS DISTINCT FROM n.start_time
