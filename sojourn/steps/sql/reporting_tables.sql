SELECT seq, stop_time::DATE AS cal_date, lower(strftime(stop_time - INTERVAL 1 MONTH, 'full_result_%B_%Y')) AS table_name
FROM status_log
