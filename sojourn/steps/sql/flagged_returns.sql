SELECT seq, from_status, to_status, if(from_status = 'Выполнено' AND to_status = 'Возвращено', '1', '0') AS return_check FROM status_log
