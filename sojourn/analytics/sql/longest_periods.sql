-- with: stays
SELECT date_trunc('month', ended)::DATE AS report_month, from_status AS status,
    row_number() OVER (PARTITION BY report_month, status ORDER BY work_seconds DESC, seq)::INT AS place,
    seq, issue_key, person_name, work_seconds,
    work_seconds / nullif(sum(work_seconds) OVER (PARTITION BY report_month, status), 0) AS share
FROM stays WHERE from_status IS NOT NULL QUALIFY place <= 10
