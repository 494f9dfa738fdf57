WITH sources AS (
    SELECT 'issue' AS source_kind, issue_key AS source_value FROM status_log
    UNION ALL SELECT 'author', author_login FROM status_log
)
SELECT source_kind, source_value, sum(count(*)) OVER (PARTITION BY source_kind)::BIGINT AS n_total, count(*) AS estimated_changes
FROM sources WHERE source_value IS NOT NULL GROUP BY source_kind, source_value QUALIFY 100 * estimated_changes >= n_total
