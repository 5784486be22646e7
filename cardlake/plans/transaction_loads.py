"""Transaction loads that survive replays and restarts.

``merge_transaction_batches`` upserts batches into a table keyed by
TRANSACTION_ID: each batch writes only the ids that other batches lack, into its
own partition, so replaying a batch adds nothing and the order of batches does
not matter.

``resume_transaction_load`` loads a source chunk by chunk (a chunk is a group of
source files), each into a folder of its own. A restart skips the folders that
Spark has marked as complete. Readers see the load once every chunk is in.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.plans.cleaning import clean_transactions
from cardlake.plans.loading import TABLE_SCHEMAS, TRANSACTION_TABLE
from cardlake.sources.batches import BATCH, BatchTable
from cardlake.sources.store import TableStore
from cardlake.sources.tables import source_path

log = logging.getLogger(__name__)

TX_SCHEMA = TABLE_SCHEMAS[TRANSACTION_TABLE]
MERGED_TABLE = "card_transaction_merged"
RESUMABLE_TABLE = "card_transaction_load"
# One row: the load that readers see.
COMPLETE_LOADS = "card_transaction_complete_load"


def _tag(parts: Sequence[str]) -> str:
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def merge_batch(store: TableStore, batch: DataFrame, batch_id: str, table: str = MERGED_TABLE) -> DataFrame:
    """Merge one batch of cleaned transactions into ``table``; returns the merged table.

    Rows sharing a TRANSACTION_ID are copies (so they share YEAR_MONTH too):
    the batch keeps one row per id and drops ids the table already holds in
    the same month. Only the month partitions the batch touches are read for
    that anti-join; the list of touched months is small (one key per month),
    so it is taken to the driver and becomes a partition filter.
    """
    merged = BatchTable(store, table, TX_SCHEMA, "STRING")
    months = [r[0] for r in batch.select("YEAR_MONTH").distinct().collect()]
    known = [m for m in months if m is not None]
    touched = F.col("YEAR_MONTH").isin(known)
    if len(known) < len(months):
        touched = touched | F.col("YEAR_MONTH").isNull()
    current = merged.rows().where(touched & (F.col(BATCH) != batch_id)).select("TRANSACTION_ID", "YEAR_MONTH")
    fresh = batch.dropDuplicates(["TRANSACTION_ID"])
    same = ((fresh["TRANSACTION_ID"] == current["TRANSACTION_ID"])
            & fresh["YEAR_MONTH"].eqNullSafe(current["YEAR_MONTH"]))
    merged.write(fresh.join(current, same, "left_anti").hint("rebalance", "YEAR_MONTH"), batch_id, ["YEAR_MONTH"])
    return merged.rows().select(*schemas.TRANSACTION_COLUMNS)


def source_files(spark: SparkSession, path: str) -> list[str]:
    """The data files behind a source path, in name order (driver-side file listing only)."""
    return sorted(spark.read.format("parquet").load(path).inputFiles())


def file_versions(spark: SparkSession, files: Sequence[str]) -> list[Row]:
    """Path, size and modification time of each file in name order; a file replaced under its name counts as new."""
    if not files:
        return []
    found = spark.read.format("binaryFile").load(list(files)).select("path", "length", F.unix_micros("modificationTime"))
    return sorted(found.collect())


# Source bytes per batch or chunk: enough to keep a large cluster busy with one
# job, few enough that a stop loses little work.
BATCH_BYTES = 256 * 1024**3


def file_groups(versions: Sequence[Row], most_bytes: int) -> list[list[Row]]:
    """Consecutive files in groups of at most so many bytes; a larger file is a group by itself."""
    groups, size = [], 0
    for version in versions:
        size += version["length"]
        if not groups or size > most_bytes:
            groups.append([])
            size = version["length"]
        groups[-1].append(version)
    return groups


def _group_tag(group: Sequence[Row]) -> str:
    return _tag([" ".join(map(str, version)) for version in group])


def _read_group(spark: SparkSession, group: Sequence[Row]) -> DataFrame:
    return clean_transactions(spark.read.schema(schemas.RAW_TRANSACTION).parquet(*[version["path"] for version in group]))


def merge_transaction_batches(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Merge the raw transaction source into the merged table, one batch per ``batch_bytes`` of source files.

    A batch is named by its files' versions, so merging the same files again
    replaces their batch by the same rows, a file replaced under its name is
    merged anew, and a replay under another name adds no rows.
    """
    store = store or TableStore.for_source(spark, source_dir)
    merged = None
    files = source_files(spark, source_path(source_dir, "card_txn_raw"))
    for group in file_groups(file_versions(spark, files), batch_bytes):
        merged = merge_batch(store, _read_group(spark, group), _group_tag(group))
    return merged if merged is not None else spark.createDataFrame([], TX_SCHEMA)


def resumable_load(spark: SparkSession, files: Sequence[str], store: TableStore,
                   chunk_bytes: int = BATCH_BYTES, max_chunks: int | None = None) -> DataFrame | None:
    """Load cleaned transactions from ``files``, resuming after the chunks already committed.

    Returns the published table, or None when this run stopped (``max_chunks``)
    before every chunk was written. Chunks are fixed by the sorted file list,
    so every restart of the same load sees the same chunks.
    """
    versions = file_versions(spark, files)
    load = f"{RESUMABLE_TABLE}/load={_tag([_group_tag(versions), str(chunk_bytes)])}"
    written = 0
    for n, chunk in enumerate(file_groups(versions, chunk_bytes)):
        folder = f"{store.table_dir(load)}/chunk={n}"
        if store.committed(folder):
            continue
        if max_chunks is not None and written >= max_chunks:
            log.info("%s stopped with chunks left", load)
            return None
        # What a stopped write left in the folder goes.
        _read_group(spark, chunk).hint("rebalance", "YEAR_MONTH").write.mode("overwrite").partitionBy("YEAR_MONTH").parquet(folder)
        written += 1
    store.replace(COMPLETE_LOADS, spark.createDataFrame([(load,)], "load string"))
    return read_published(store)


def read_published(store: TableStore) -> DataFrame | None:
    """The last load with all of its chunks, or None."""
    complete = store.read(COMPLETE_LOADS)
    if complete is None or not store.exists(path := store.table_dir(complete.first()["load"])):
        return None
    return store.read_path(path, f"{TX_SCHEMA}, chunk INT").select(*schemas.TRANSACTION_COLUMNS)


def resume_transaction_load(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                            max_chunks: int | None = None) -> DataFrame:
    """Run (or resume) the chunked transaction load of a source folder to completion."""
    store = store or TableStore.for_source(spark, source_dir)
    files = source_files(spark, source_path(source_dir, "card_txn_raw"))
    out = resumable_load(spark, files, store, max_chunks=max_chunks)
    if out is None:
        out = read_published(store)
    return out if out is not None else spark.createDataFrame([], TX_SCHEMA)


def _merge_sql() -> str:
    from cardlake.plans.cleaning import CLEAN_TRANSACTIONS_SQL
    return f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY CREDIT_CARD_NO) = 1
"""


MERGE_TRANSACTION_BATCHES_SQL = _merge_sql()
