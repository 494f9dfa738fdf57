-- with: changes = logged_changes, creations = logged_creations
WITH rounded AS (
    SELECT * REPLACE (date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS stop_time),
        row_number() OVER (PARTITION BY part ORDER BY issue_key NULLS LAST, changes.stop_time NULLS LAST, seq) AS id,
        CASE WHEN from_status IS DISTINCT FROM 'Новая' OR to_status IS NULL THEN 'previous'
             WHEN to_status = 'Новая' THEN 'own' ELSE 'creation' END AS start_rule
    FROM changes
)
SELECT *, lag(stop_time) OVER numbering AS stop_above,
    coalesce(lag(issue_key) OVER numbering = issue_key, false) AS same_issue,
    (SELECT date_trunc('second', min(create_date) + INTERVAL 500 MILLISECOND)
     FROM creations WHERE creations.issue_key = rounded.issue_key) AS created
FROM rounded WINDOW numbering AS (PARTITION BY part ORDER BY id)
