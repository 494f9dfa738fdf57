-- with: tracker_creations
SELECT * FROM tracker_creations
