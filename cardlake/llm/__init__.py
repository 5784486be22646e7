"""Preparing text, vectors and conversations for training language models.

Each module holds one operator that takes and returns DataFrames, and the job
``name(spark, source_dir)`` that applies it to a whole table of the source folder.
"""
