-- with: moves, openings, office_days
WITH answered AS (
    SELECT DISTINCT ON (issue_key) issue_key, ended AS responded_at, author_login AS responder
    FROM moves WHERE from_status = 'Новая' AND to_status <> 'Новая' ORDER BY move_no
)
SELECT issue_key, created, responded_at, responder,
    if(created <= responded_at, (SELECT coalesce(sum(epoch(least(responded_at, closes) - greatest(created, opens))), 0)::BIGINT
        FROM office_days WHERE closes > created AND opens < responded_at), NULL) AS response_seconds
FROM openings LEFT JOIN answered USING (issue_key)
