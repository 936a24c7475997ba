"""quarry: log analytics, managed tables and versioned wide-column data on Apache Spark.

Every job is a DataFrame plan: reads are Parquet scans with pushed filters, work is
built-in Spark expressions, joins and aggregations, and writes are distributed.
"""

__version__ = "0.1.0"
