-- with: tracker_transitions
SELECT * FROM tracker_transitions
