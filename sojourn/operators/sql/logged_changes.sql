-- The log as the input of a single report. Each value of "part" is numbered on its own.
SELECT 0 AS part, * FROM status_log
