"""Standalone jobs that run individual steps of the monthly pipeline over full tables.

Use them to inspect a single step's row-level output when debugging a report.
"""
