-- with: stays
SELECT detail_level, if(detail_level >= 1, strftime(ended, '%Y-%m'), '(all)') AS report_month,
    if(detail_level >= 2, project, '(all)') AS project, if(detail_level = 3, from_status, '(all)') AS status,
    count(*) AS n_periods, count(DISTINCT issue_key) AS n_issues,
    sum(work_seconds)::BIGINT AS work_seconds, sum(elapsed_seconds)::BIGINT AS elapsed_seconds
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM stays WHERE from_status IS NOT NULL) GROUP BY ALL
