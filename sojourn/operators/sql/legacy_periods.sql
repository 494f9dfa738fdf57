-- with: paired_changes
SELECT *, CASE start_rule WHEN 'own' THEN stop_time WHEN 'creation' THEN created ELSE stop_above END AS start_time
FROM paired_changes
