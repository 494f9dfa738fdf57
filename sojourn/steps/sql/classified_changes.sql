SELECT seq, status, minstr_stat, work_stat FROM status_log JOIN status_classes ON status = from_status || ' - ' || to_status
