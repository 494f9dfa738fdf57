"""Graph jobs over helpdesk data: issue links, parent-child hierarchies and handoffs between people.

All of them use iterative joins. State is materialized to shared storage between iterations, which truncates
the lineage and limits recomputation after an executor failure to one iteration.
"""
