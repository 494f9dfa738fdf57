-- with: measured_periods
SELECT part, id, issue_key, person_name, strftime(p.start_time, '%Y-%m-%d %H:%M:%S') AS start_time, status,
    strftime(p.stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time,
    if((from_status, to_status) = ('Выполнено', 'Возвращено'), '1', '0') AS return_check,
    if(to_status = 'Закрыто', p.stop_time::DATE, NULL) AS close_date,
    work_seconds, minstr_stat, elapsed_seconds, work_stat
FROM measured_periods AS p JOIN status_classes ON status = from_status || ' - ' || to_status
