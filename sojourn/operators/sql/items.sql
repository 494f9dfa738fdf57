-- with: edits
SELECT *, item.field AS field_name, item.fromstring AS old_value, item.tostring AS new_value
FROM (SELECT * EXCLUDE (edit), unnest(edit.items) AS item, generate_subscripts(edit.items, 1) AS item_no FROM edits)
