-- with: issues = stored_issues
SELECT *,
    try_cast(regexp_extract(fields.created, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)([+-]\d{4})?$', 1)
        AS TIMESTAMP) AS create_date,
    try_cast(regexp_extract(fields.resolutiondate, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)([+-]\d{4})?$', 1)
        AS TIMESTAMP) AS resolved
FROM issues
