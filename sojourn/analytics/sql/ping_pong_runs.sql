-- with: moves
WITH marked AS (
    SELECT *, from_status = lag(to_status) OVER history AND to_status = lag(from_status) OVER history
        AND from_status <> to_status AS reverses
    FROM moves WINDOW history AS (PARTITION BY issue_key ORDER BY move_no)
), runs AS (
    SELECT *, sum(if(reverses, 0, 1)) OVER (PARTITION BY issue_key ORDER BY move_no) AS run FROM marked
)
SELECT arg_min(seq, move_no) AS first_seq, issue_key, arg_min(from_status, move_no) AS status_a,
    arg_min(to_status, move_no) AS status_b, count(*) AS n_moves, min(stop_time) AS started_at, max(stop_time) AS ended_at
FROM runs GROUP BY issue_key, run HAVING n_moves >= 4
