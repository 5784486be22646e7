"""Jobs, by subject: loading, requests, lookups, billing, serving, accounts, quality, analytics, loans,
reports, sketches, modeling and database.

Each module holds operators over DataFrames and ``*_job`` (or job-named)
functions of ``(spark, source_dir)`` that read a folder of raw tables.
"""
