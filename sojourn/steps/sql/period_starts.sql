-- with: periods
SELECT seq, from_status, to_status, start_time FROM periods
