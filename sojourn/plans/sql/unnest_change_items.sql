-- with: items
SELECT issue_key, history_no, item_no, changed_at, author_login, person_name, field_name, old_value, new_value FROM items
