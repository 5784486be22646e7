"""Replacing named tables in the session's catalog.

For deployments with a metastore: the database is created if missing and the
table replaced whole. A table cannot be overwritten while the same job reads
it, so write a derived table under a new name (or use the snapshot store in
``cardlake.sources.store``, whose readers never see a half-written table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_table(df: DataFrame, database: str, table: str, partition_by: Sequence[str] = (),
                  location: str | None = None) -> DataFrame:
    """Create ``database`` if missing and replace ``database.table`` with ``df``; returns the table.

    ``location`` makes it an external table at that path, else it lives in the
    catalog's warehouse.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    name = f"{quote(database)}.{quote(table)}"
    writer.saveAsTable(name)
    return spark.table(name)
