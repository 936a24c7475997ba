"""End-to-end jobs. Each takes ``(spark, source_dir)`` where ``source_dir`` holds the
input tables as ``<name>.parquet`` datasets, and returns the job's result DataFrame."""
