-- with: closed_in_april
SELECT issue_key, fields.status.name AS status_name FROM closed_in_april
