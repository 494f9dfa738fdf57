-- with: report, export_report_csv
SELECT status, coalesce(exported.n, 0) AS n_exported, reported.n - n_exported AS n_set_aside
FROM (SELECT status, count(*) AS n FROM report GROUP BY ALL) AS reported
LEFT JOIN (SELECT status, count(*) AS n FROM export_report_csv GROUP BY ALL) AS exported USING (status)
