SELECT * FROM tracker_issues
WHERE len(list_filter(changelog.histories, lambda edit:
    regexp_full_match(edit.created, '2023-04-(0[1-9]|[12]\d|30)T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?([+-]\d{4})?')
    AND len(list_filter(edit.items, lambda item: item.field = 'status' AND item.tostring = 'Закрыто')) > 0)) > 0
