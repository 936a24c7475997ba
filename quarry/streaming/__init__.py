"""Structured Streaming versions of the log, query-log and change-log jobs.

Every job reads Parquet files as they land in a folder, keeps its progress in a
checkpoint folder, and writes each micro-batch so that a replayed batch rewrites the
same output: a stop at any point followed by a restart yields the same final result
as one uninterrupted run.
"""
