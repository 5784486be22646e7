"""Load jobs: read the raw sources with declared schemas, clean them and replace the tables.

Each load writes a new snapshot through :class:`TableStore`, so a load that
fails part-way leaves the previous table readable and a rerun replaces it.
The transaction table is partitioned by YEAR_MONTH, so lookups by month read
only their month's files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.plans import cleaning
from cardlake.plans.cleaning import (
    CLEAN_BRANCHES_SQL, CLEAN_CARDHOLDERS_SQL, CLEAN_TRANSACTIONS_SQL,
)
from cardlake.sources.store import TableStore
from cardlake.sources.tables import source_path

log = logging.getLogger(__name__)

BRANCH_TABLE = "branch"
TRANSACTION_TABLE = "card_transaction"
CUSTOMER_TABLE = "card_customer"

TABLE_SCHEMAS = {
    BRANCH_TABLE: schemas.RAW_BRANCH,
    TRANSACTION_TABLE: (
        "CREDIT_CARD_NO STRING, CUST_SSN BIGINT, BRANCH_CODE BIGINT, TRANSACTION_TYPE STRING, "
        "TRANSACTION_VALUE DECIMAL(18,2), TRANSACTION_ID BIGINT, TIMEID STRING, YEAR_MONTH INT"
    ),
    CUSTOMER_TABLE: (
        "SSN BIGINT, FIRST_NAME STRING, MIDDLE_NAME STRING, LAST_NAME STRING, CREDIT_CARD_NO STRING, "
        "CUST_CITY STRING, CUST_STATE STRING, CUST_COUNTRY STRING, CUST_ZIP STRING, CUST_PHONE STRING, "
        "CUST_EMAIL STRING, LAST_UPDATED TIMESTAMP, FULL_STREET_ADDRESS STRING"
    ),
}

# Source table of each loaded table.
SOURCES = {
    BRANCH_TABLE: "branch_master",
    TRANSACTION_TABLE: "card_txn_raw",
    CUSTOMER_TABLE: "cardholder_raw",
}


def _store(spark: SparkSession, source_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore.for_source(spark, source_dir)


def _publish(store: TableStore, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    path = store.replace(name, df, partition_by=partition_by, rebalance=bool(partition_by))
    table = store.read_path(path, TABLE_SCHEMAS[name])
    log.info("loaded %s: %d rows written to %s", name, table.count(), path)
    return table


def load_branches(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                  source_format: str = "parquet") -> DataFrame:
    """Replace the branch table with the cleaned branch records; returns the written table."""
    df = cleaning.branches(spark, source_dir, source_format)
    return _publish(_store(spark, source_dir, store), BRANCH_TABLE, df)


def load_card_transactions(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                           source_format: str = "parquet") -> DataFrame:
    """Replace the transaction table, partitioned by YEAR_MONTH; returns the written table."""
    df = cleaning.transactions(spark, source_dir, source_format)
    return _publish(_store(spark, source_dir, store), TRANSACTION_TABLE, df, ["YEAR_MONTH"])


def load_cardholders(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                     source_format: str = "parquet") -> DataFrame:
    """Replace the customer table with the cleaned cardholder rows; returns the written table."""
    df = cleaning.cardholders(spark, source_dir, source_format)
    return _publish(_store(spark, source_dir, store), CUSTOMER_TABLE, df)


LOADERS = {
    BRANCH_TABLE: load_branches,
    TRANSACTION_TABLE: load_card_transactions,
    CUSTOMER_TABLE: load_cardholders,
}


def loaded_table(store: TableStore, name: str) -> DataFrame | None:
    """The current snapshot of a loaded table ('branch', 'card_transaction', 'card_customer'), typed.

    Lookups and reports take these in place of the cleaned raw sources; the
    transaction table's YEAR_MONTH partitions are then pruned by month filters
    and, through the join key, by month lookups.
    """
    return store.read(name, TABLE_SCHEMAS[name])


CLEANERS = {
    BRANCH_TABLE: cleaning.branches,
    TRANSACTION_TABLE: cleaning.transactions,
    CUSTOMER_TABLE: cleaning.cardholders,
}


def current_table(spark: SparkSession, source_dir: str, name: str, store: TableStore | None = None) -> DataFrame:
    """The table as last loaded into ``store`` or, without a store, the cleaned source."""
    if store is None:
        return CLEANERS[name](spark, source_dir)
    table = loaded_table(store, name)
    if table is None:
        raise LookupError(f"table {name} was never loaded into {store.root}")
    return table


def source_record_count(spark: SparkSession, source_dir: str, name: str,
                        source_format: str = "parquet") -> DataFrame:
    """Records in a source, counted without the declared schema.

    Parquet sources are counted from their footers; multi-line JSON array files
    by the length of each file's top-level array (a file that is not one
    complete array counts as NULL, which never reconciles).
    """
    if source_format == "json":
        path = f"{source_dir.rstrip('/')}/{name}"
        files = spark.read.text(path, wholetext=True)
        return files.agg(
            F.when(F.count_if(F.json_array_length("value").isNull()) == 0,
                   F.sum(F.json_array_length("value"))).cast("bigint").alias("expected"))
    raw = spark.read.format("parquet").load(source_path(source_dir, name))
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("expected"))


def reconcile_load_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                          load_missing: bool = True, source_format: str = "parquet") -> DataFrame:
    """Compare each source's record count with the rows of its loaded table.

    One row per table (branch, card_transaction, card_customer) with
    ``expected``, ``found`` (0 when the table is missing) and ``ok``. A mismatch
    is reported, not raised. With ``load_missing``, a table never loaded into
    the store is loaded first.
    """
    store = _store(spark, source_dir, store)
    parts = []
    for table, source in SOURCES.items():
        loaded = store.read(table)
        if loaded is None and load_missing:
            loaded = LOADERS[table](spark, source_dir, store, source_format)
        expected = source_record_count(spark, source_dir, source, source_format)
        parts.append(expected.select(F.lit(table).alias("table_name"), "expected",
                                     F.lit(None).cast("bigint").alias("found")))
        if loaded is not None:
            parts.append(loaded.agg(F.count(F.lit(1)).cast("bigint").alias("found")).select(
                F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("expected"), "found"))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    out = both.groupBy("table_name").agg(
        F.max("expected").alias("expected"),
        F.coalesce(F.max("found"), F.lit(0).cast("bigint")).alias("found"))
    return out.withColumn("ok", F.coalesce(F.col("expected") == F.col("found"), F.lit(False)))


def card_data_load(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                   source_format: str = "parquet") -> DataFrame:
    """Load branches, cardholders and transactions, then reconcile the counts.

    Sources are Parquet tables or, with ``source_format`` 'json', folders of
    multi-line JSON array files. Returns the reconciliation rows, which are
    computed once and logged with the overall verdict.
    """
    store = _store(spark, source_dir, store)
    load_branches(spark, source_dir, store, source_format)
    load_cardholders(spark, source_dir, store, source_format)
    load_card_transactions(spark, source_dir, store, source_format)
    result = reconcile_load_counts(spark, source_dir, store, load_missing=False, source_format=source_format)
    rows = result.collect()
    verdict = all(r["ok"] for r in rows)
    log.info("card data load %s: %s", "complete" if verdict else "INCOMPLETE",
             ", ".join(f"{r['table_name']} {r['found']}/{r['expected']}" for r in rows))
    return spark.createDataFrame(rows, result.schema)


LOAD_BRANCHES_SQL = CLEAN_BRANCHES_SQL
LOAD_CARD_TRANSACTIONS_SQL = CLEAN_TRANSACTIONS_SQL
LOAD_CARDHOLDERS_SQL = CLEAN_CARDHOLDERS_SQL

RECONCILE_LOAD_COUNTS_SQL = """
SELECT 'branch' AS table_name, count(*) AS expected, count(*) AS found, true AS ok FROM branch_master
UNION ALL
SELECT 'card_transaction', count(*), count(*), true FROM card_txn_raw
UNION ALL
SELECT 'card_customer', count(*), count(*), true FROM cardholder_raw
"""
