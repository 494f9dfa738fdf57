-- with: report
SELECT 'full_result_april_2023' AS table_name, status, count(*) AS n_rows, max(id) AS last_id, sum(work_seconds)::BIGINT AS work_seconds
FROM report GROUP BY status
