"""Helpers shared by the operators: Python-computed columns and saved intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cardlake.session import shared_dir

# Rows handed to Python code at once: long texts of so many rows still fit in a small worker.
ROWS_AT_ONCE = 128
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def quoted(name: str) -> str:
    """A column name as an exact reference, also when it holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def computed(df: DataFrame, column: str, fields: list[T.StructField],
             setup: Callable[[], Callable[[list], Iterable[list]]], keep: list[str] | None = None,
             raw: bool = False) -> DataFrame:
    """Add columns that Python computes from one column, a few rows at a time.

    ``setup`` runs once per task and returns a function from a list of values to
    one list per new column. ``keep`` names the input columns to carry along
    (default: all); an input column with the name of a new one is replaced.
    ``raw`` hands strings over as UTF-8 bytes.
    """
    new = {field.name for field in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(F.col(quoted(column)).alias("value"), *[F.col(quoted(c)) for c in kept])
    names = [*kept, *[field.name for field in fields]]
    types = [to_arrow_type(field.dataType) for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = part.column(0).cast(pa.binary()) if raw else part.column(0)
                made = [pa.array(x, kind) for x, kind in zip(compute(values.to_pylist()), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=names)

    return source.mapInArrow(run, T.StructType([*source.schema.fields[1:], *fields]))


_written: list[str] | None = None


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """Lists the folders that ``saved`` makes within the block, in their order."""
    global _written
    outer, _written = _written, []
    try:
        yield _written
    finally:
        _written = outer


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that ``written_tables`` listed."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _handed_over(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Within the block, Spark hands Python code at most so many rows at once."""
    before = spark.conf.get(_BATCH_ROWS)
    if rows:
        spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write a result as a new Parquet table in the shared folder and return the table.

    Later steps read it instead of computing it again, and it outlives executors.
    Both Spark and its Python workers hold whole batches of rows in memory;
    ``rows_at_once`` bounds them where rows are large.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cardlake-llm/{name}-{uuid.uuid4().hex}"
    if _written is not None:
        _written.append(path)
    with _handed_over(spark, rows_at_once):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def bucket_of(column: str, buckets: int):
    """crc32 of a column's text modulo ``buckets``; null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))) % buckets
