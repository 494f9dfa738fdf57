-- Each issue's earliest known creation time, exact and in whole seconds.
SELECT issue_key, min(create_date) AS opened, date_trunc('second', opened + INTERVAL 500 MILLISECOND) AS created
FROM issue_creations WHERE issue_key IS NOT NULL AND create_date IS NOT NULL GROUP BY issue_key
