-- with: status_periods
SELECT seq, elapsed_seconds, to_seconds(elapsed_seconds)::VARCHAR AS elapsed_text FROM status_periods
