-- with: edits
SELECT issue_key, history_no, changed_at, author_login, person_name, coalesce(len(edit.items), 0) AS n_items FROM edits
