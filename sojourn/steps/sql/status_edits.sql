-- with: items
SELECT issue_key, history_no, changed_at, author_login, person_name, count(*) AS n_items
FROM items WHERE field_name = 'status' GROUP BY ALL
