"""cardlake: card and loan analytics on Spark.

Cleans branch, cardholder, transaction and loan-feed records, loads them as
Parquet tables, and answers lookups, billing runs, data-quality checks and
reports as DataFrame jobs. Every job is a plain function over DataFrames or a
``(spark, source_dir)`` entry point that reads the raw tables of a folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas", "session"]
