-- with: nested_changes
SELECT issue_key, stop_time, author_login, person_name, from_status, to_status FROM nested_changes
