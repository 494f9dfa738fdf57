SELECT *, row_number() OVER (ORDER BY create_date NULLS LAST, issue_key) AS age_rank
FROM (SELECT issue_key, min(create_date) AS create_date FROM issue_creations WHERE issue_key IS NOT NULL GROUP BY ALL)
QUALIFY age_rank <= 200000
