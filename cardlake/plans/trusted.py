"""The trusted transaction table: one row per purchase, checked against the calendar, the types, customers and branches.

All rows are written once, in two parts: trusted purchases, and those in
quarantine with the reasons that keep them out. Either part is read without
touching the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake.plans.quality import INVALID_TRANSACTION_DATES_SQL, known_type, unknown_values
from cardlake.sources.store import TableStore
from cardlake.sources.tables import read_source

CHECKED_TABLE = "checked_transaction"
COLUMNS = ["TRANSACTION_ID", "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
           "TRANSACTION_DATE", "reasons"]


def checked_transactions(raw: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Every purchase once, with its date, its known type and the ordered reasons not to trust it.

    Reasons are 'date' (a part is missing or there is no such day), 'type' (the
    label means no known type), 'customer' and 'branch' (missing or unknown).
    Trusted rows have none. Unknown customers and branches are found among the
    distinct keys, so only short lists are joined to the transactions.
    """
    once = raw.dropDuplicates(["TRANSACTION_ID"])
    unknown_ssn = unknown_values(raw, "CUST_SSN", raw_customers.select("SSN")).withColumn("_no_customer", F.lit(True))
    unknown_branch = unknown_values(raw, "BRANCH_CODE", raw_branches.select("BRANCH_CODE")).withColumn("_no_branch", F.lit(True))
    day = F.when(cf.is_calendar_day("YEAR", "MONTH", "DAY"), F.make_date("YEAR", "MONTH", "DAY"))
    meant = known_type("TRANSACTION_TYPE")
    faults = [("date", day.isNull()), ("type", meant.isNull()),
              ("customer", F.col("CUST_SSN").isNull() | F.col("_no_customer").isNotNull()),
              ("branch", F.col("BRANCH_CODE").isNull() | F.col("_no_branch").isNotNull())]
    return (once.join(unknown_ssn, "CUST_SSN", "left").join(unknown_branch, "BRANCH_CODE", "left")
            .select("TRANSACTION_ID", "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE",
                    F.coalesce(meant, "TRANSACTION_TYPE").alias("TRANSACTION_TYPE"),
                    cf.money("TRANSACTION_VALUE").alias("TRANSACTION_VALUE"), day.alias("TRANSACTION_DATE"),
                    F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults])).alias("reasons")))


def _part(store: TableStore, trusted: bool) -> DataFrame:
    table = store.read(CHECKED_TABLE)
    if table is None:
        raise LookupError(f"table {CHECKED_TABLE} was never written into {store.root}")
    return table.where(F.col("trusted") == trusted)


def trusted_table(store: TableStore) -> DataFrame:
    """The trusted purchases as last written."""
    return _part(store, True).select(*COLUMNS[:-1])


def quarantined_rows(store: TableStore) -> DataFrame:
    """The purchases kept out of the trusted table, with their reasons."""
    return _part(store, False).select(*COLUMNS)


def trusted_transactions(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the trusted and the quarantined purchases together; returns all of them with their reasons."""
    store = store or TableStore.for_source(spark, source_dir)
    checked = checked_transactions(*[read_source(spark, source_dir, t) for t in ("card_txn_raw", "cardholder_raw", "branch_master")])
    path = store.replace(CHECKED_TABLE, checked.withColumn("trusted", F.size("reasons") == 0), ["trusted"])
    return store.read_path(path).select(*COLUMNS)


TRUSTED_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (TRANSACTION_ID) *,
         CASE lower(regexp_replace(TRANSACTION_TYPE, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))
              WHEN 'bills' THEN 'Bills' WHEN 'education' THEN 'Education' WHEN 'entertainment' THEN 'Entertainment'
              WHEN 'gas' THEN 'Gas' WHEN 'grocery' THEN 'Grocery' WHEN 'healthcare' THEN 'Healthcare'
              WHEN 'test' THEN 'Test' END AS meant,
         TRANSACTION_ID IN (SELECT TRANSACTION_ID FROM ({INVALID_TRANSACTION_DATES_SQL})) AS no_day,
         CUST_SSN IS NULL OR CUST_SSN NOT IN (SELECT SSN FROM cardholder_raw) AS no_customer,
         BRANCH_CODE IS NULL OR BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_master) AS no_branch
  FROM card_txn_raw)
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, coalesce(meant, TRANSACTION_TYPE) AS TRANSACTION_TYPE,
       CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
       CASE WHEN NOT no_day THEN make_date(YEAR, MONTH, DAY) END AS TRANSACTION_DATE,
       list_filter([CASE WHEN no_day THEN 'date' END, CASE WHEN meant IS NULL THEN 'type' END,
                    CASE WHEN no_customer THEN 'customer' END, CASE WHEN no_branch THEN 'branch' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM t
"""
