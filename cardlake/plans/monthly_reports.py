"""Transaction reports kept current by month: a delivery changes the stored results of its own months only.

Delivered transactions are stored by delivery and month. For each month that a
delivery touches, count and value per type and branch are computed again from
the stored rows; the reports are built from these few results, so their cost
grows with the delivery, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake import schemas
from cardlake.operators.ranking import rank_all, top_k
from cardlake.plans.loading import TABLE_SCHEMAS, TRANSACTION_TABLE
from cardlake.sources.batches import BATCH, BatchTable
from cardlake.sources.store import TableStore

DELIVERED_TABLE = "monthly/card_transaction"
TOTALS_TABLE = "monthly/type_branch_totals"
TOTALS_SCHEMA = "TRANSACTION_TYPE STRING, BRANCH_CODE BIGINT, transaction_count BIGINT, total_value DECIMAL(18,2), YEAR_MONTH INT"


def monthly_totals(store: TableStore) -> DataFrame:
    """Stored count and value per month (NULL its own), type and branch."""
    path = store.table_dir(TOTALS_TABLE)
    return store.read_path(path, TOTALS_SCHEMA) if store.exists(path) else store.spark.createDataFrame([], TOTALS_SCHEMA)


def add_delivery(store: TableStore, transactions: DataFrame, delivery: str) -> None:
    """Store cleaned transactions and compute the months they fall in again.

    All rows count, also copies of rows in other deliveries. Adding a delivery of
    the same name again replaces its rows, so a failed one can be repeated.
    """
    delivered = BatchTable(store, DELIVERED_TABLE, TABLE_SCHEMAS[TRANSACTION_TABLE], "STRING")
    delivered.write(transactions.select(*schemas.TRANSACTION_COLUMNS).hint("rebalance", "YEAR_MONTH"), delivery, ["YEAR_MONTH"])
    stored = delivered.rows()
    # One key per month: few enough for a partition filter.
    months = [row[0] for row in stored.where(F.col(BATCH) == delivery).select("YEAR_MONTH").distinct().collect()]
    touched = F.col("YEAR_MONTH").isin([month for month in months if month is not None])
    if None in months:
        touched = touched | F.col("YEAR_MONTH").isNull()
    totals = (stored.where(touched).groupBy("TRANSACTION_TYPE", "BRANCH_CODE", "YEAR_MONTH")
              .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value")))
    (totals.hint("rebalance", "YEAR_MONTH").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("YEAR_MONTH").parquet(store.table_dir(TOTALS_TABLE)))


def save_monthly_reports(store: TableStore, transaction_type: str = "Healthcare", k: int = 3) -> DataFrame:
    """Rank types, months and the branches of one type from the stored results; each report is saved as a table."""
    totals = monthly_totals(store)
    value, label = F.col("value").desc_nulls_last(), F.col("group_label").asc_nulls_last()
    counted = F.sum("transaction_count").cast("decimal(18,2)").alias("value")
    types = rank_all(totals.groupBy(F.col("TRANSACTION_TYPE").alias("group_label")).agg(counted), [value, label])
    months = top_k(totals.where("YEAR_MONTH is not null").groupBy("YEAR_MONTH").agg(counted),
                   [value, F.col("YEAR_MONTH")], k).withColumn("group_label", cf.month_label("YEAR_MONTH"))
    branches = top_k(totals.where(F.col("TRANSACTION_TYPE") == transaction_type).groupBy("BRANCH_CODE")
                     .agg(F.sum("total_value").cast("decimal(18,2)").alias("value")), [value, F.col("BRANCH_CODE").asc_nulls_last()], k)
    branches = branches.withColumn("group_label", F.coalesce(F.col("BRANCH_CODE").cast("string"), F.lit("NULL")))
    saved = None
    for name, report in {"transaction_types": types, "top_months": months, f"top_{transaction_type.lower()}_branches": branches}.items():
        rows = report.select(F.lit(name).alias("report"), "rank", "group_label", "value")
        written = store.read_path(store.replace(f"monthly/reports/{name}", rows))
        saved = written if saved is None else saved.unionByName(written)
    return saved


def refresh_monthly_reports(store: TableStore, transactions: DataFrame, delivery: str) -> DataFrame:
    """Add a delivery of cleaned transactions and return the reports brought up to date."""
    add_delivery(store, transactions, delivery)
    return save_monthly_reports(store)


def _sql() -> str:
    from cardlake.plans.reports import CARD_ANALYSIS_REPORTS_SQL, LOAN_ANALYSIS_REPORTS_SQL
    return f"""
SELECT * FROM ({CARD_ANALYSIS_REPORTS_SQL}) WHERE report = 'transaction_types'
UNION ALL
SELECT report, rank, group_label, CAST(value AS DECIMAL(18,2)) FROM ({LOAN_ANALYSIS_REPORTS_SQL})
WHERE report IN ('top_months', 'top_healthcare_branches')
"""


# A full computation over all deliveries.
MONTHLY_REPORTS_SQL = _sql()
