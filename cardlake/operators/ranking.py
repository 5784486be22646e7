"""Top-k and dense ranking with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1 to k.

    ``order`` must be total. Spark plans a global limit after a sort as a
    take-ordered step: each partition keeps its own k best rows, and only those
    reach the single final task.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3 under a total ``order`` (small results only: one task)."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
