"""Choosing one row per key by a total order, with map-side combining.

``groupBy(key).agg(min(struct(order..., row...)))`` keeps one candidate per key
per partition before the shuffle, so a key holding a large share of the rows
costs no more than any other key, unlike a window that sorts every row of the
key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascending(c: str) -> list[Column]:
    """Sort parts for 'smallest first, NULL last'."""
    return [F.col(c).isNull(), F.col(c)]


def latest_first(c: str) -> list[Column]:
    """Sort parts for 'latest timestamp first, NULL last'."""
    return [F.col(c).isNull(), -F.unix_micros(F.col(c))]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest under ``order`` (a list of sort parts).

    Ties left by ``order`` go to the row smallest in ``columns`` order, so the
    result does not depend on partitioning.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    parts = [p.alias(f"order{i}") for i, p in enumerate(order)]
    for i, c in enumerate(rest):
        missing, value = ascending(c)
        parts += [missing.alias(f"missing{i}"), value.alias(f"value{i}")]
    # The sort key holds every column, so the row is read back from it.
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("best"))
    return best.select(*keys, *[F.col(f"best.value{i}").alias(c) for i, c in enumerate(rest)]).select(*columns)
