"""The nightly run: from raw sources to loaded tables, edited customers and reports over what was loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans import accounts, loading, loans, reports
from cardlake.plans.accounts import APPLY_CUSTOMER_CHANGES_SQL
from cardlake.plans.cleaning import CLEAN_CARDHOLDERS_SQL
from cardlake.plans.reports import CARD_ANALYSIS_REPORTS_SQL, LOAN_ANALYSIS_REPORTS_SQL
from cardlake.sources.store import TableStore
from cardlake.sources.tables import read_source

log = logging.getLogger(__name__)

COUNTS_TABLE = "load_counts"


def nightly_warehouse_run(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load all tables, edit the customers, reconcile the counts, and report on the written tables.

    Each step reads what the one before has written. The customer table starts
    from its source every night, so a rerun over the same inputs gives the same
    tables. Counts that don't match are logged and kept in the table
    ``load_counts``; the reports are built all the same. Returns the rows of all
    seven reports, each of which is also saved as its own table.
    """
    store = store or TableStore.for_source(spark, source_dir)
    loading.load_branches(spark, source_dir, store)
    transactions = loading.load_card_transactions(spark, source_dir, store)
    applications = loans.load_loan_feed(spark, source_dir, store)
    customers = edit_customers(loading.load_cardholders(spark, source_dir, store), read_source(spark, source_dir, "profile_edits"), store)
    counts = store.read_path(store.replace(COUNTS_TABLE, loading.reconcile_load_counts(spark, source_dir, store, load_missing=False)))
    for row in counts.where("not ok").collect():
        log.warning("load of %s is incomplete: %d rows of %d", row["table_name"], row["found"], row["expected"])
    built = [reports.save_card_reports(store, transactions, customers), reports.save_loan_reports(store, applications, transactions)]
    rows = [part.select("report", "rank", "group_label", F.col("value").cast("decimal(18,2)").alias("value")) for part in built]
    return rows[0].unionByName(rows[1])


def edit_customers(customers: DataFrame, edits: DataFrame, store: TableStore) -> DataFrame:
    """Replace the customer table by the given one with its accepted edits; returns the written table."""
    path = store.replace(loading.CUSTOMER_TABLE, accounts.apply_changes(customers, edits))
    return store.read_path(path, loading.TABLE_SCHEMAS[loading.CUSTOMER_TABLE])


# The card reports over edited customers instead of those of the source.
NIGHTLY_WAREHOUSE_RUN_SQL = f"""
WITH edited AS ({APPLY_CUSTOMER_CHANGES_SQL})
SELECT * FROM ({CARD_ANALYSIS_REPORTS_SQL.replace(CLEAN_CARDHOLDERS_SQL, "SELECT * FROM edited")})
UNION ALL
SELECT report, rank, group_label, CAST(value AS DECIMAL(18,2)) FROM ({LOAN_ANALYSIS_REPORTS_SQL})
"""
