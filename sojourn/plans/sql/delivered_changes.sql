-- with: load_transition_csv
SELECT 0 AS part, line_id AS seq, * FROM load_transition_csv
