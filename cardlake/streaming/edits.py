"""Streaming profile edits: each micro-batch is previewed against the customers and recorded.

No streaming state is needed: the latest accepted value of a field is the one
with the highest CHANGE_SEQ, which is found at read time across all
micro-batches, so late SUBMITTED_AT values and batch boundaries change nothing.
Refused edits are recorded with their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake import schemas
from cardlake.operators.choose import first_per_key
from cardlake.plans import cleaning
from cardlake.plans.accounts import preview_changes
from cardlake.plans.customers import current_customers
from cardlake.sources.batches import BatchTable
from cardlake.sources.store import TableStore
from cardlake.sources.tables import source_path
from cardlake.streaming.sources import read_stream
from cardlake.streaming.transactions import RUN_TO_END, checkpoint_dir

CHECKED_SCHEMA = ("CHANGE_SEQ BIGINT, SSN BIGINT, FIELD STRING, NEW_VALUE STRING, proposed_value STRING, status STRING, "
                  "SUBMITTED_AT TIMESTAMP")


def checked_edits(store: TableStore) -> BatchTable:
    """Every edit that has arrived, with its status and the value to store."""
    return BatchTable(store, "stream/profile_edits", CHECKED_SCHEMA)


def start_profile_edits(spark: SparkSession, edits_path: str, customers: DataFrame, store: TableStore,
                        trigger: dict = RUN_TO_END, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start applying the edit files under ``edits_path`` against cleaned ``customers``.

    ``customers`` should be a stored table (for example the current customer
    rows): it is read again for every micro-batch.
    """
    checked = checked_edits(store)

    def check_batch(batch: DataFrame, number: int) -> None:
        preview = preview_changes(batch, customers).drop("current_value")
        checked.write(preview.join(batch.select("CHANGE_SEQ", "SUBMITTED_AT"), "CHANGE_SEQ"), number)

    edits = read_stream(spark, edits_path, schemas.PROFILE_EDIT, max_files_per_trigger)
    return (edits.writeStream.foreachBatch(check_batch)
            .option("checkpointLocation", checkpoint_dir(store, "profile_edits"))
            .trigger(**trigger).start())


def current_profile_values(store: TableStore) -> DataFrame:
    """The latest accepted value per (SSN, FIELD) so far."""
    accepted = checked_edits(store).rows().where("status = 'accepted'").select(
        "SSN", "FIELD", F.col("proposed_value").alias("value"), "CHANGE_SEQ", "SUBMITTED_AT")
    return first_per_key(accepted, ["SSN", "FIELD"], [-F.col("CHANGE_SEQ")])


def refused_edits(store: TableStore) -> DataFrame:
    """Every refused edit with its status."""
    return checked_edits(store).rows().where("status != 'accepted'").select("CHANGE_SEQ", "SSN", "FIELD", "NEW_VALUE", "status")


def stream_profile_edits(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every edit that has arrived; returns the latest accepted value per (SSN, FIELD)."""
    store = store or TableStore.for_source(spark, source_dir)
    # Each micro-batch looks its SSNs up in the current customer rows, written
    # once here instead of being cleaned again for every batch.
    customers = store.read_path(store.replace("stream/profile_edit_customers",
                                              current_customers(cleaning.cardholders(spark, source_dir))))
    start_profile_edits(spark, source_path(source_dir, "profile_edits"), customers,
                        store, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return current_profile_values(store)


def _sql() -> str:
    from cardlake.plans.accounts import PREVIEW_CUSTOMER_CHANGES_SQL
    return f"""
SELECT p.SSN, p.FIELD, p.proposed_value AS value, p.CHANGE_SEQ, e.SUBMITTED_AT
FROM ({PREVIEW_CUSTOMER_CHANGES_SQL}) p JOIN profile_edits e ON e.CHANGE_SEQ = p.CHANGE_SEQ
WHERE p.status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY p.SSN, p.FIELD ORDER BY p.CHANGE_SEQ DESC) = 1
"""


STREAM_PROFILE_EDITS_SQL = _sql()
