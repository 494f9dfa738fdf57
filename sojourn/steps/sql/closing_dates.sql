SELECT seq, to_status, if(to_status = 'Закрыто', (stop_time + INTERVAL 500 MILLISECOND)::DATE, NULL) AS close_date FROM status_log
