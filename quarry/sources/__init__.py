"""Readers for the job inputs: Parquet tables and plain text files."""
