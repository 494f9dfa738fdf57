-- with: stays
SELECT issue_key, from_status AS status, count(*) AS n_periods, sum(work_seconds)::BIGINT AS work_seconds,
    sum(elapsed_seconds)::BIGINT AS elapsed_seconds, min(started) AS first_start, max(ended) AS last_stop
FROM stays WHERE from_status IS NOT NULL GROUP BY ALL
