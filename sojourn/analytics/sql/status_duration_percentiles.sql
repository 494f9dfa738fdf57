-- with: stays
SELECT project, status, n AS n_periods, sorted[(50 * n + 99) // 100] AS p50_seconds, sorted[(85 * n + 99) // 100] AS p85_seconds,
    sorted[(95 * n + 99) // 100] AS p95_seconds, sorted[n] AS max_seconds, list_avg(sorted) AS mean_seconds
FROM (
    SELECT project, from_status AS status, count(*) AS n, list_sort(list(work_seconds)) AS sorted
    FROM stays WHERE from_status IS NOT NULL GROUP BY ALL
)
