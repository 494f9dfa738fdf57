-- with: load_transition_csv
SELECT part, {delivery: 0, source_id: seq} AS seq, issue_key, stop_time, from_status, to_status
FROM (SELECT unnest(['old', 'new']) AS part, * FROM status_log)
UNION ALL
SELECT 'new', {delivery: 1, source_id: min(line_id)}, issue_key, stop_time, from_status, to_status
FROM load_transition_csv AS d
WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL AND NOT EXISTS (
    FROM status_log AS l WHERE l.issue_key = d.issue_key AND l.stop_time = d.stop_time
        AND l.from_status IS NOT DISTINCT FROM d.from_status AND l.to_status IS NOT DISTINCT FROM d.to_status
)
GROUP BY issue_key, stop_time, from_status, to_status
