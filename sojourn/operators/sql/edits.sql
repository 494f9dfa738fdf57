-- with: issues = stored_issues
SELECT *, edit.author.key AS author_login, edit.author.displayname AS person_name,
    try_cast(regexp_extract(edit.created, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)([+-]\d{4})?$', 1)
        AS TIMESTAMP) AS changed_at
FROM (
    SELECT * EXCLUDE (fields, changelog), unnest(changelog.histories) AS edit,
        generate_subscripts(changelog.histories, 1) AS history_no
    FROM issues
)
