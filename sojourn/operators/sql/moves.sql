-- The changes that have an issue and a time, each once, numbered within their issue.
SELECT *, split_part(issue_key, '-', 1) AS project,
    date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS ended,
    row_number() OVER history AS move_no,
    lead(stop_time) OVER history AS next_time
FROM (
    SELECT * EXCLUDE (seq), min(seq) AS seq FROM status_log
    WHERE issue_key IS NOT NULL AND stop_time IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY issue_key ORDER BY stop_time, seq)
