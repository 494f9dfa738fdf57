-- with: items
SELECT *, 0 AS part, (history_no, item_no) AS seq, changed_at AS stop_time, old_value AS from_status, new_value AS to_status
FROM items WHERE field_name = 'status'
