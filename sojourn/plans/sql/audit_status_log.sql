-- with: moves, openings
SELECT seq, 'missing_key' AS rule_name, issue_key FROM status_log WHERE issue_key IS NULL
UNION ALL SELECT seq, 'missing_time', issue_key FROM status_log WHERE stop_time IS NULL
UNION ALL SELECT seq, 'missing_status', issue_key FROM status_log WHERE from_status IS NULL OR to_status IS NULL
UNION ALL SELECT seq, 'repeat', issue_key FROM status_log
    QUALIFY seq > min(seq) OVER (PARTITION BY issue_key, stop_time, author_login, person_name, from_status, to_status)
UNION ALL SELECT seq, 'late', issue_key FROM moves QUALIFY max(stop_time) OVER (PARTITION BY issue_key ORDER BY seq) > stop_time
UNION ALL SELECT seq, 'chain_break', issue_key FROM moves
    QUALIFY lag(to_status) OVER (PARTITION BY issue_key ORDER BY move_no) <> from_status
UNION ALL SELECT seq, 'no_creation', issue_key FROM moves ANTI JOIN openings USING (issue_key)
UNION ALL SELECT seq, 'before_creation', issue_key FROM moves JOIN openings USING (issue_key)
    WHERE stop_time + INTERVAL 1 SECOND < opened
