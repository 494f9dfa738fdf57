-- with: issues = downloads, tracker_transitions
SELECT * FROM tracker_transitions
