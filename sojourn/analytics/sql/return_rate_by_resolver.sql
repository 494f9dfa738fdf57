-- with: moves
SELECT m.author_login, last(m.person_name ORDER BY m.stop_time, m.seq) FILTER (m.person_name IS NOT NULL) AS person_name,
    count(*) AS n_resolutions, count(*) FILTER (n.from_status = 'Выполнено' AND n.to_status = 'Возвращено') AS n_returned,
    count(*) - count(n.seq) AS n_pending, n_returned / nullif(count(n.seq), 0) AS return_rate
FROM moves AS m LEFT JOIN moves AS n ON n.issue_key = m.issue_key AND n.move_no = m.move_no + 1
WHERE m.to_status = 'Выполнено' AND m.author_login IS NOT NULL GROUP BY m.author_login
