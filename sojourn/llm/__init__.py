"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored, so
they cannot cause name collisions. An operator may scan its input more than once, so pass a materialized table.
:mod:`sojourn.llm.queries` applies each operator to the tables in a directory.
"""
