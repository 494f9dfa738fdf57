WITH steps AS (
    SELECT DISTINCT issue_key, from_status, to_status FROM status_log
    WHERE issue_key IS NOT NULL AND from_status IS NOT NULL AND to_status IS NOT NULL
), scored AS (
    SELECT *, (count(*) OVER (PARTITION BY from_status, to_status) + 1)
        / (count(*) OVER (PARTITION BY from_status) + count(DISTINCT to_status) OVER ()) AS probability
    FROM steps
)
SELECT issue_key, count(*) AS n_steps, avg(-ln(probability)) AS surprise,
    first(from_status ORDER BY probability, from_status, to_status) AS rarest_from,
    first(to_status ORDER BY probability, from_status, to_status) AS rarest_to
FROM scored GROUP BY issue_key
