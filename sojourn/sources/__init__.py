"""Readers and writers for JSON responses, the landing zone, staging CSV, report exports and restartable tables."""
