"""A folder of Parquet tables where every write is published whole or not at all.

Each ``replace`` writes a new snapshot folder ``<table>/version=<id>``. Spark's
file committer marks a finished job with ``_SUCCESS``; readers take the newest
committed snapshot, so a failed or running write is never seen and earlier
snapshots stay readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import warehouse_for

SUCCESS = "_SUCCESS"
MOVES_AT_ONCE = 16


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The default warehouse of the tables loaded from ``source_dir``."""
        return cls(spark, warehouse_for(spark, source_dir))

    # -- file system access through Hadoop, so any shared file system works --
    @cached_property
    def _path(self):
        """Makes a Hadoop path. Finding the class takes longer than most file operations, so it is done once."""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str, prefix: str = "") -> list[str]:
        if not self.exists(path):
            return []
        out = []
        for status in self._fs(path).listStatus(self._path(path)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                out.append(name)
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file in one piece (create fails if it already exists)."""
        stream = self._fs(path).create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def files(self, pattern: str) -> list[str]:
        """Files that match a path pattern."""
        found = self._fs(pattern).globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in found if status.isFile()]

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Rename files within the store, each from its first path to its second, many at a time."""
        fs = self._fs(self.root)

        def move(names: tuple[str, str]) -> None:
            if not fs.rename(*map(self._path, names)):
                raise OSError("could not move {} to {}".format(*names))

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(move, moves))

    def remove_own(self, path: str) -> None:
        """Remove a folder that the caller has made itself."""
        self._fs(path).delete(self._path(path), True)

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/{SUCCESS}")

    # -- snapshot tables --
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                rebalance: bool = False) -> str:
        """Write ``df`` as the next snapshot of ``name`` and return its folder.

        With ``rebalance``, rows are spread by the partition columns through
        adaptive rebalancing, which splits hot partitions and merges small ones
        so each partition folder gets few, evenly sized files.
        """
        path = f"{self.table_dir(name)}/version={new_version()}"
        if rebalance and partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def versions(self, name: str) -> list[str]:
        """Committed snapshot folders of ``name``, oldest first."""
        base = self.table_dir(name)
        dirs = [f"{base}/{d}" for d in self.list_dirs(base, "version=")]
        return [d for d in dirs if self.committed(d)]

    def latest(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def read_path(self, path: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.format("parquet")
        if schema:
            reader = reader.schema(schema)
        return reader.load(path)

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The newest committed snapshot of ``name``, or None if it was never written."""
        path = self.latest(name)
        return None if path is None else self.read_path(path, schema)

    def register_view(self, name: str, view: str | None = None, schema: str | None = None) -> DataFrame | None:
        """Point a temporary view at the newest committed snapshot, so SQL sees the current table.

        Re-running it after a new snapshot repoints the view; readers of the old
        view keep their snapshot.
        """
        df = self.read(name, schema)
        if df is not None:
            df.createOrReplaceTempView(view or name.replace("/", "_"))
        return df
