"""Structured Streaming jobs: transaction ingest, running aggregates, profile edits and the loan feed.

Every job keeps its progress in a checkpoint folder in the warehouse, so a
stopped job restarts where it left off without losing or doubling rows. The
runners use an available-now trigger: they process everything that has
arrived and stop, which suits scheduled runs and tests; the same queries run
continuously with a processing-time trigger.
"""
