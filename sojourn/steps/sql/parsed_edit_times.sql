-- with: edits
SELECT issue_key, edit.created AS time_text, changed_at AS wall_clock FROM edits
