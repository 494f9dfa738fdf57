"""Streaming jobs that update tables incrementally as files arrive.

Duplicates and late changes can arrive months after the event, so the jobs set no watermarks and never drop
a row for being late. Each job processes all available input and returns its table. Rerun it with the same
``output_dir`` to ingest new files or to resume after an interruption.
"""
