-- with: openings
SELECT issue_key, n_changes, opened AS create_date
FROM (SELECT issue_key, count(*) AS n_changes FROM status_log GROUP BY ALL) FULL JOIN openings USING (issue_key)
