"""Reusable DataFrame operators: choosing current rows, ranking, keyed merges and sketches."""
