-- with: moves
SELECT project, window_start, count(*) FILTER (to_status = 'Выполнено') AS n_resolutions,
    count(*) FILTER (from_status = 'Выполнено' AND to_status = 'Возвращено') AS n_returns,
    n_returns / nullif(n_resolutions, 0) AS return_rate
FROM (SELECT *, stop_time::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM moves)
GROUP BY project, window_start HAVING n_resolutions + n_returns > 0
