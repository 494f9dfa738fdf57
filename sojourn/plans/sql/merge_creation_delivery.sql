-- with: load_creation_csv, openings
WITH versions AS (
    SELECT issue_key, date_trunc('second', create_date + INTERVAL 500 MILLISECOND) AS version FROM issue_creations
    UNION SELECT issue_key, create_date FROM load_creation_csv
)
SELECT issue_key, min(version) AS create_date, created AS old_create_date,
    CASE WHEN created IS NULL THEN 'inserted' WHEN min(version) < created THEN 'updated' ELSE 'kept' END AS merge_action,
    count(*) AS n_versions
FROM versions LEFT JOIN openings USING (issue_key)
WHERE issue_key IS NOT NULL AND version IS NOT NULL GROUP BY issue_key, created
