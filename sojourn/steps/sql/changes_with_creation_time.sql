-- with: openings
SELECT seq, issue_key, opened AS create_date FROM status_log LEFT JOIN openings USING (issue_key)
