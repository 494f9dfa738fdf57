SELECT * FROM issue_creations
