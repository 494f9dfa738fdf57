-- with: report
SELECT * EXCLUDE (part) FROM report
