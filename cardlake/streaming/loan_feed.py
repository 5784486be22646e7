"""Streaming loan feed: fetches are parsed as they arrive and later fetches supersede earlier ones.

Each micro-batch records its parsed fetches and objects. The current loan table
is made of all of them by the rules of the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardlake import schemas
from cardlake.sources import loan_feed
from cardlake.sources.batches import BatchTable
from cardlake.sources.store import TableStore
from cardlake.sources.tables import source_path
from cardlake.streaming.sources import read_stream
from cardlake.streaming.transactions import RUN_TO_END, checkpoint_dir

ROW_SCHEMA = ("FETCH_ID BIGINT, PAGE_URL STRING, FETCHED_AT TIMESTAMP, usable BOOLEAN, reason STRING, accepted BOOLEAN, "
              + schemas.LOAN_APPLICATION)


def recorded_rows(store: TableStore) -> BatchTable:
    return BatchTable(store, "stream/loan_rows", ROW_SCHEMA)


def start_loan_feed(spark: SparkSession, pages_path: str, store: TableStore, trigger: dict = RUN_TO_END,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading the feed-page files under ``pages_path``."""
    recorded = recorded_rows(store)
    pages = read_stream(spark, pages_path, schemas.LOAN_FEED_PAGE, max_files_per_trigger)
    return (pages.writeStream.foreachBatch(lambda batch, number: recorded.write(loan_feed.parsed_rows(batch), number))
            .option("checkpointLocation", checkpoint_dir(store, "loan_feed"))
            .trigger(**trigger).start())


def current_loans(store: TableStore) -> DataFrame:
    """Per page, the applications of its latest usable fetch so far."""
    return loan_feed.loan_rows(recorded_rows(store).rows())


def quarantine(store: TableStore) -> DataFrame:
    """Unusable fetches and refused objects so far, with their reason."""
    return loan_feed.feed_rejects(recorded_rows(store).rows())


def stream_loan_feed(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every feed page that has arrived; returns the current loan applications."""
    store = store or TableStore.for_source(spark, source_dir)
    start_loan_feed(spark, source_path(source_dir, "loan_feed_pages"), store,
                    max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return current_loans(store)
