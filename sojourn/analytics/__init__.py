"""Questions that a helpdesk asks of its history.

Each job takes a session and the helpdesk's folder. The function above it does the same work on DataFrames
or on ordered groups, for callers whose data lives elsewhere. *Moves* and *stays* are defined in
:mod:`sojourn.operators.periods`.
"""
