"""Report entry points: the card and the loan-and-trend report sets, each built in one job.

Every report is saved as its own table in the warehouse; the returned rows are
the union of the saved tables, read back, so nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans import analytics, cleaning, loans
from cardlake.sources.store import TableStore

CARD_REPORT_SCHEMA = "report STRING, rank INT, group_label STRING, value DECIMAL(18,2)"
LOAN_REPORT_SCHEMA = "report STRING, rank INT, group_label STRING, value DOUBLE"


def _save_all(store: TableStore, reports: dict[str, DataFrame], schema: str, stage: str) -> DataFrame:
    """Compute every report in one job, then save each as its own table; returns all rows.

    The union is written once, so inputs shared by several reports are scanned
    once (Spark reuses their identical exchanges); each report table is then
    split from the small staged result.
    """
    union = None
    for df in reports.values():
        union = df if union is None else union.unionByName(df)
    staged = store.read_path(store.replace(f"reports/{stage}", union), schema)
    for name in reports:
        store.replace(f"reports/{name}", staged.where(F.col("report") == name))
    return staged


def card_reports(tx: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    types = analytics.transaction_type_counts(tx)
    states = analytics.top_states(customers, 10)
    top = analytics.top_customers_by_spend(tx, customers, 10)
    money = "decimal(18,2)"
    return {
        "transaction_types": types.select(F.lit("transaction_types").alias("report"), "rank",
                                          F.col("TRANSACTION_TYPE").alias("group_label"),
                                          F.col("transaction_count").cast(money).alias("value")),
        "top_states": states.select(F.lit("top_states").alias("report"), "rank",
                                    F.col("CUST_STATE").alias("group_label"),
                                    F.col("customer_count").cast(money).alias("value")),
        "top_customers": top.select(F.lit("top_customers").alias("report"), "rank",
                                    analytics.masked_label().alias("group_label"),
                                    F.col("total").cast(money).alias("value")),
    }


def save_card_reports(store: TableStore, tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction-type, top-state and top-spender reports, each saved; also the two distinct counts."""
    store.replace("reports/distinct_transaction_types", analytics.distinct_transaction_types(tx))
    store.replace("reports/distinct_states", analytics.distinct_states(customers))
    return _save_all(store, card_reports(tx, customers), CARD_REPORT_SCHEMA, "card_analysis")


def card_analysis_reports(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The card reports over the cleaned sources."""
    return save_card_reports(store or TableStore.for_source(spark, source_dir),
                             cleaning.transactions(spark, source_dir), cleaning.cardholders(spark, source_dir))


def _rate_rows(report: str, rate: DataFrame, labels: list[str]) -> DataFrame:
    stack = ", ".join(f"{i + 1}, '{name}', CAST({name} AS DOUBLE)" for i, name in enumerate(labels))
    return rate.select(F.lit(report).alias("report"),
                       F.expr(f"stack({len(labels)}, {stack}) AS (rank, group_label, value)")) \
        .select("report", F.col("rank").cast("int"), "group_label", "value")


def loan_reports(applications: DataFrame, tx: DataFrame) -> dict[str, DataFrame]:
    months = analytics.top_months(tx, 3)
    branches = analytics.top_branches_by_type(tx, "Healthcare", 3)
    approval, rejection = loans.both_segment_rates(applications)
    return {
        "self_employed_approval": _rate_rows("self_employed_approval", approval,
                                             ["approved", "not_approved", "approval_pct"]),
        "married_male_rejection": _rate_rows("married_male_rejection", rejection,
                                             ["rejected", "not_rejected", "rejection_pct"]),
        "top_months": months.select(F.lit("top_months").alias("report"), "rank",
                                    F.col("month_label").alias("group_label"),
                                    F.col("transaction_count").cast("double").alias("value")),
        "top_healthcare_branches": branches.select(
            F.lit("top_healthcare_branches").alias("report"), "rank",
            F.coalesce(F.col("BRANCH_CODE").cast("string"), F.lit("NULL")).alias("group_label"),
            F.col("total_value").cast("double").alias("value")),
    }


def save_loan_reports(store: TableStore, applications: DataFrame, tx: DataFrame) -> DataFrame:
    """Approval, rejection, top-month and top-healthcare-branch reports, each saved."""
    return _save_all(store, loan_reports(applications, tx), LOAN_REPORT_SCHEMA, "loan_analysis")


def loan_analysis_reports(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The loan and trend reports over the cleaned sources."""
    return save_loan_reports(store or TableStore.for_source(spark, source_dir), loans.loans(spark, source_dir),
                             cleaning.transactions(spark, source_dir))


def _card_sql() -> str:
    from cardlake.plans.analytics import MASKED_CARD_LABELS_SQL, TOP_CUSTOMERS_BY_SPEND_SQL, TOP_STATES_SQL
    from cardlake.plans.analytics import TRANSACTION_TYPE_COUNTS_SQL
    return f"""
SELECT 'transaction_types' AS report, rank, TRANSACTION_TYPE AS group_label,
       CAST(transaction_count AS DECIMAL(18,2)) AS value FROM ({TRANSACTION_TYPE_COUNTS_SQL})
UNION ALL
SELECT 'top_states', rank, CUST_STATE, CAST(customer_count AS DECIMAL(18,2)) FROM ({TOP_STATES_SQL})
UNION ALL
SELECT 'top_customers', t.rank, m.label, t.total
FROM ({TOP_CUSTOMERS_BY_SPEND_SQL}) t JOIN ({MASKED_CARD_LABELS_SQL}) m ON t.rank = m.rank
"""


def _loan_sql() -> str:
    from cardlake.plans.analytics import TOP_BRANCHES_BY_TYPE_SQL, TOP_MONTHS_SQL
    from cardlake.plans.loans import MARRIED_MALE_REJECTION_RATE_SQL, SELF_EMPLOYED_APPROVAL_RATE_SQL
    return f"""
SELECT 'self_employed_approval' AS report, 1 AS rank, 'approved' AS group_label, CAST(approved AS DOUBLE) AS value
FROM ({SELF_EMPLOYED_APPROVAL_RATE_SQL})
UNION ALL SELECT 'self_employed_approval', 2, 'not_approved', CAST(not_approved AS DOUBLE)
FROM ({SELF_EMPLOYED_APPROVAL_RATE_SQL})
UNION ALL SELECT 'self_employed_approval', 3, 'approval_pct', CAST(approval_pct AS DOUBLE)
FROM ({SELF_EMPLOYED_APPROVAL_RATE_SQL})
UNION ALL SELECT 'married_male_rejection', 1, 'rejected', CAST(rejected AS DOUBLE)
FROM ({MARRIED_MALE_REJECTION_RATE_SQL})
UNION ALL SELECT 'married_male_rejection', 2, 'not_rejected', CAST(not_rejected AS DOUBLE)
FROM ({MARRIED_MALE_REJECTION_RATE_SQL})
UNION ALL SELECT 'married_male_rejection', 3, 'rejection_pct', CAST(rejection_pct AS DOUBLE)
FROM ({MARRIED_MALE_REJECTION_RATE_SQL})
UNION ALL SELECT 'top_months', rank, month_label, CAST(transaction_count AS DOUBLE) FROM ({TOP_MONTHS_SQL})
UNION ALL SELECT 'top_healthcare_branches', rank, coalesce(CAST(BRANCH_CODE AS VARCHAR), 'NULL'),
       CAST(total_value AS DOUBLE) FROM ({TOP_BRANCHES_BY_TYPE_SQL})
"""


CARD_ANALYSIS_REPORTS_SQL = _card_sql()
LOAN_ANALYSIS_REPORTS_SQL = _loan_sql()
