-- with: changes = delivered_changes, creations = load_creation_csv, report
SELECT * EXCLUDE (part) FROM report
