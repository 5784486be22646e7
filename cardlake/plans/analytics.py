"""Card reports: counts, top-k rankings, rollups and per-customer summaries.

Aggregations run before any join wherever the semantics allow: transactions
are first summed per (card, SSN) or per SSN, so the join to customers moves
one row per group instead of one per transaction, and a hot card or SSN is
combined map-side before the shuffle. Every ranking is a total order, ties
broken by the group key, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake.operators.choose import first_per_key, latest_first
from cardlake.operators.ranking import rank_all, top_k
from cardlake.plans import cleaning
from cardlake.plans.cleaning import CLEAN_BRANCHES_SQL, CLEAN_CARDHOLDERS_SQL, CLEAN_TRANSACTIONS_SQL
from cardlake.plans.customers import CURRENT_CUSTOMERS_SQL, current_customers


def _desc_nulls_last(c: str):
    return F.col(c).desc_nulls_last()


def _asc_nulls_last(c: str):
    return F.col(c).asc_nulls_last()


def full_name(last: str = "LAST_NAME", middle: str = "MIDDLE_NAME", first: str = "FIRST_NAME"):
    """Last, middle and first name joined by single spaces; NULL if any part is NULL."""
    return F.concat(F.col(last), F.lit(" "), F.col(middle), F.lit(" "), F.col(first))


def transaction_type_counts(tx: DataFrame) -> DataFrame:
    """Rows per exact TRANSACTION_TYPE label (NULL its own row), ranked by count then label."""
    counts = tx.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("transaction_count"))
    return rank_all(counts, [_desc_nulls_last("transaction_count"), _asc_nulls_last("TRANSACTION_TYPE")]) \
        .select("TRANSACTION_TYPE", "transaction_count", "rank")


def distinct_transaction_types(tx: DataFrame) -> DataFrame:
    return tx.agg(F.count_distinct("TRANSACTION_TYPE").alias("distinct_types"))


def top_states(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most customer rows (rows, not distinct SSNs)."""
    counts = customers.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("customer_count"))
    return top_k(counts, [_desc_nulls_last("customer_count"), _asc_nulls_last("CUST_STATE")], k) \
        .select("rank", "CUST_STATE", "customer_count")


def distinct_states(customers: DataFrame, k: int = 10) -> DataFrame:
    """Distinct non-NULL states among the top ``k`` shown, and in the whole table."""
    shown = top_states(customers, k).agg(F.count_distinct("CUST_STATE").alias("shown_states"))
    every = customers.agg(F.count_distinct("CUST_STATE").alias("all_states"))
    both = (shown.select("shown_states", F.lit(None).cast("bigint").alias("all_states"))
            .unionByName(every.select(F.lit(None).cast("bigint").alias("shown_states"), "all_states")))
    return both.agg(F.max("shown_states").alias("shown_states"), F.max("all_states").alias("all_states"))


def spend_by_card(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend per (card, customer names), transactions joined to the current customer row.

    Transactions are summed per (card, SSN) first; only those partial sums meet
    the customers in the join.
    """
    per_card = (tx.where(F.col("CUST_SSN").isNotNull())
                .groupBy("CREDIT_CARD_NO", "CUST_SSN")
                .agg(F.sum("TRANSACTION_VALUE").alias("part")))
    names = current_customers(customers).select(
        F.col("SSN").alias("CUST_SSN"), "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")
    return (per_card.join(names, "CUST_SSN")
            .groupBy("CREDIT_CARD_NO", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")
            .agg(F.sum("part").cast("decimal(18,2)").alias("total")))


def top_customers_by_spend(tx: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` card and name groups with the largest totals, with dollar labels."""
    order = [_desc_nulls_last("total"), _asc_nulls_last("CREDIT_CARD_NO"), _asc_nulls_last("LAST_NAME"),
             _asc_nulls_last("MIDDLE_NAME"), _asc_nulls_last("FIRST_NAME")]
    best = top_k(spend_by_card(tx, customers), order, k)
    return best.select("rank", "CREDIT_CARD_NO", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME",
                       full_name().alias("full_name"), "total",
                       cf.dollars_with_separators("total").alias("amount_label"))


def masked_label():
    """'****' + last four card characters + line feed + full name; NULL when the name is NULL."""
    return F.concat(F.lit("****"), F.right(F.col("CREDIT_CARD_NO"), F.lit(4)), F.lit("\n"), F.col("full_name"))


def masked_card_labels(top: DataFrame) -> DataFrame:
    """The chart label of every top spender, per rank."""
    return top.select("rank", masked_label().alias("label"))


def top_months(tx: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` months with the most transactions, labelled 'YYYY-MM'."""
    counts = (tx.where(F.col("YEAR_MONTH").isNotNull())
              .groupBy("YEAR_MONTH").agg(F.count(F.lit(1)).alias("transaction_count")))
    return top_k(counts, [_desc_nulls_last("transaction_count"), _asc_nulls_last("YEAR_MONTH")], k) \
        .select("rank", "YEAR_MONTH", cf.month_label("YEAR_MONTH").alias("month_label"), "transaction_count")


def branch_type_totals(tx: DataFrame) -> DataFrame:
    """Count and value per (branch, type), with each branch's rank within its type."""
    totals = (tx.groupBy("BRANCH_CODE", "TRANSACTION_TYPE")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value")))
    w = Window.partitionBy("TRANSACTION_TYPE").orderBy(_desc_nulls_last("total_value"), _asc_nulls_last("BRANCH_CODE"))
    return totals.withColumn("type_rank", F.row_number().over(w).cast("int"))


def top_branches_by_type(tx: DataFrame, transaction_type: str = "Healthcare", k: int = 3,
                         ignore_case: bool = False) -> DataFrame:
    """The ``k`` branches with the largest total value of one transaction type.

    The type is compared exactly; with ``ignore_case`` it is compared under the
    case-insensitive UTF8_LCASE collation (which Parquet cannot push down).
    """
    label = F.col("TRANSACTION_TYPE")
    wanted = (F.collate(label, "UTF8_LCASE") == F.lit(transaction_type)) if ignore_case \
        else (label == F.lit(transaction_type))
    totals = (tx.where(wanted)
              .groupBy("BRANCH_CODE")
              .agg(F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value")))
    best = top_k(totals, [_desc_nulls_last("total_value"), _asc_nulls_last("BRANCH_CODE")], k)
    return best.select("rank", "BRANCH_CODE", "total_value",
                       cf.dollars_with_separators("total_value").alias("amount_label"))


def monthly_type_volume(tx: DataFrame) -> DataFrame:
    """Count and value per (month, type), per month and overall, in one rollup."""
    rolled = (tx.where(F.col("YEAR_MONTH").isNotNull())
              .rollup("YEAR_MONTH", "TRANSACTION_TYPE")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value"),
                   F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "YEAR_MONTH", "TRANSACTION_TYPE", "transaction_count", "total_value")


def spend_by_customer_state(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, transactions and spending per state of the current customer row."""
    per_ssn = (tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").alias("v"),
                    F.count("TRANSACTION_VALUE").alias("nv")))
    states = current_customers(customers).select(F.col("SSN").alias("CUST_SSN"), "CUST_STATE")
    return (per_ssn.join(states, "CUST_SSN")
            .groupBy("CUST_STATE")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("n").alias("transaction_count"),
                 F.sum("v").cast("decimal(18,2)").alias("total_value"),
                 F.sum("nv").alias("amounts"))
            .select("CUST_STATE", "customers", "transaction_count", "total_value",
                    F.when(F.col("amounts") > 0, F.col("total_value").cast("double") / F.col("amounts"))
                    .alias("avg_value")))


def customer_spend_summary(tx: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per distinct SSN: transactions, cards used, total and first and last TIMEID."""
    per_ssn = (tx.where(F.col("CUST_SSN").isNotNull()).groupBy(F.col("CUST_SSN").alias("SSN"))
               .agg(F.count(F.lit(1)).alias("transaction_count"),
                    F.count_distinct("CREDIT_CARD_NO").alias("card_count"),
                    F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value"),
                    F.min("TIMEID").alias("first_timeid"), F.max("TIMEID").alias("last_timeid")))
    ssns = raw_customers.select("SSN").distinct()
    return (ssns.join(per_ssn, "SSN", "left")
            .select("SSN", F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
                    F.coalesce("card_count", F.lit(0)).cast("bigint").alias("card_count"),
                    "total_value", "first_timeid", "last_timeid"))


def current_branches(branches: DataFrame) -> DataFrame:
    """One cleaned row per branch code: latest LAST_UPDATED, then smallest in column order."""
    return first_per_key(branches, ["BRANCH_CODE"], latest_first("LAST_UPDATED"))


def transactions_enriched(tx: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction with its branch's state and ZIP and its customer's state and full name.

    Both dimensions hold one row per key, so the joins never add rows; unknown
    keys give NULL attributes. The branch table has a fixed size, so Spark
    broadcasts it on its measured size; the customer join is a sort-merge join
    whose hot SSNs adaptive execution splits.
    """
    b = current_branches(branches).select("BRANCH_CODE", "BRANCH_STATE", "BRANCH_ZIP")
    c = current_customers(customers).select(F.col("SSN").alias("CUST_SSN"), "CUST_STATE",
                                            full_name().alias("full_name"))
    return (tx.join(b, "BRANCH_CODE", "left").join(c, "CUST_SSN", "left")
            .select("CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
                    "TRANSACTION_ID", "TIMEID", "YEAR_MONTH", "BRANCH_STATE", "BRANCH_ZIP", "CUST_STATE",
                    "full_name"))


def branch_monthly_activity(tx: DataFrame) -> DataFrame:
    """Per branch (NULL its own group) and month: rows, distinct cards, value and share of the month's value.

    The distinct-card count is exact; Spark groups by (branch, month, card)
    first, so a busy branch is combined map-side before the final count.
    """
    per_branch = (tx.where(F.col("YEAR_MONTH").isNotNull())
                  .groupBy("BRANCH_CODE", "YEAR_MONTH")
                  .agg(F.count(F.lit(1)).alias("transaction_count"),
                       F.count_distinct("CREDIT_CARD_NO").alias("distinct_cards"),
                       F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_value")))
    month_total = F.sum("total_value").over(Window.partitionBy("YEAR_MONTH"))
    share = F.when(month_total != 0, F.col("total_value").cast("double") / month_total.cast("double"))
    return per_branch.select("BRANCH_CODE", "YEAR_MONTH", "transaction_count", "distinct_cards", "total_value",
                             share.alias("share_of_month"))


# A day is unusual when its spend reaches this multiple of the card's usual day, and at least this amount.
ALERT_RATIO = 3.0
ALERT_MINIMUM = 500


def card_spend_alerts(tx: DataFrame, ratio: float = ALERT_RATIO, minimum: float = ALERT_MINIMUM) -> DataFrame:
    """Card days whose spend is far above the card's usual daily spend.

    Copies of a transaction count once. A card's usual day is the average
    total of its days with spending; a window over one card's days holds at
    most one row per calendar day, however busy the card.
    """
    days = (tx.dropDuplicates(["TRANSACTION_ID"]).where(F.col("TIMEID").isNotNull())
            .groupBy("CREDIT_CARD_NO", "TIMEID")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("day_total")))
    card = Window.partitionBy("CREDIT_CARD_NO")
    # exact decimal sum, one division: the result does not depend on summation order
    usual = F.sum("day_total").over(card).cast("double") / F.count("day_total").over(card)
    scored = days.withColumn("usual_day", usual)
    ratio_col = F.when(F.col("usual_day") > 0, F.col("day_total").cast("double") / F.col("usual_day"))
    return (scored.withColumn("ratio", ratio_col)
            .where((F.col("ratio") >= ratio) & (F.col("day_total") >= minimum))
            .select("CREDIT_CARD_NO", "TIMEID", "txn_count", "day_total", "usual_day", "ratio"))


# -- jobs over a source folder --

def transaction_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_type_counts(cleaning.transactions(spark, source_dir))


def distinct_transaction_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_transaction_types(cleaning.transactions(spark, source_dir))


def top_states_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_states(cleaning.cardholders(spark, source_dir), k)


def distinct_states_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_states(cleaning.cardholders(spark, source_dir))


def top_customers_by_spend_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_customers_by_spend(cleaning.transactions(spark, source_dir), cleaning.cardholders(spark, source_dir), k)


def masked_card_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return masked_card_labels(top_customers_by_spend_job(spark, source_dir))


def top_months_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return top_months(cleaning.transactions(spark, source_dir), k)


def top_branches_by_type_job(spark: SparkSession, source_dir: str, transaction_type: str = "Healthcare",
                             k: int = 3) -> DataFrame:
    return top_branches_by_type(cleaning.transactions(spark, source_dir), transaction_type, k)


def branch_type_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_type_totals(cleaning.transactions(spark, source_dir))


def monthly_type_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_type_volume(cleaning.transactions(spark, source_dir))


def spend_by_customer_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_by_customer_state(cleaning.transactions(spark, source_dir), cleaning.cardholders(spark, source_dir))


def customer_spend_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.sources.tables import read_source
    return customer_spend_summary(cleaning.transactions(spark, source_dir),
                                  read_source(spark, source_dir, "cardholder_raw"))


def branch_monthly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_monthly_activity(cleaning.transactions(spark, source_dir))


def card_spend_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_spend_alerts(cleaning.transactions(spark, source_dir))


def transactions_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transactions_enriched(cleaning.transactions(spark, source_dir), cleaning.branches(spark, source_dir),
                                 cleaning.cardholders(spark, source_dir))


_TX = f"({CLEAN_TRANSACTIONS_SQL})"
_CUST = f"({CLEAN_CARDHOLDERS_SQL})"

TRANSACTION_TYPE_COUNTS_SQL = f"""
SELECT TRANSACTION_TYPE, count(*) AS transaction_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, TRANSACTION_TYPE ASC NULLS LAST) AS INTEGER) AS rank
FROM {_TX} GROUP BY TRANSACTION_TYPE
"""

DISTINCT_TRANSACTION_TYPES_SQL = f"SELECT count(DISTINCT TRANSACTION_TYPE) AS distinct_types FROM {_TX}"

TOP_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CUST_STATE ASC NULLS LAST) AS INTEGER) AS rank,
       CUST_STATE, count(*) AS customer_count
FROM {_CUST} GROUP BY CUST_STATE
ORDER BY customer_count DESC, CUST_STATE ASC NULLS LAST LIMIT 10
"""

DISTINCT_STATES_SQL = f"""
SELECT (SELECT count(DISTINCT CUST_STATE) FROM ({TOP_STATES_SQL})) AS shown_states,
       (SELECT count(DISTINCT CUST_STATE) FROM {_CUST}) AS all_states
"""

_SPEND_SQL = f"""
SELECT t.CREDIT_CARD_NO, c.FIRST_NAME, c.MIDDLE_NAME, c.LAST_NAME,
       CAST(sum(t.TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total
FROM {_TX} t JOIN ({CURRENT_CUSTOMERS_SQL}) c ON t.CUST_SSN = c.SSN
GROUP BY t.CREDIT_CARD_NO, c.FIRST_NAME, c.MIDDLE_NAME, c.LAST_NAME
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, CREDIT_CARD_NO, LAST_NAME NULLS LAST,
            MIDDLE_NAME NULLS LAST, FIRST_NAME NULLS LAST) AS INTEGER) AS rank,
       CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME,
       LAST_NAME || ' ' || MIDDLE_NAME || ' ' || FIRST_NAME AS full_name, total,
       '$' || format('{{:,.2f}}', CAST(total AS DOUBLE)) AS amount_label
FROM ({_SPEND_SQL})
ORDER BY total DESC NULLS LAST, CREDIT_CARD_NO, LAST_NAME NULLS LAST, MIDDLE_NAME NULLS LAST, FIRST_NAME NULLS LAST
LIMIT 10
"""

MASKED_CARD_LABELS_SQL = f"""
SELECT rank, '****' || right(CREDIT_CARD_NO, 4) || chr(10) || full_name AS label
FROM ({TOP_CUSTOMERS_BY_SPEND_SQL})
"""

TOP_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, YEAR_MONTH) AS INTEGER) AS rank, YEAR_MONTH,
       CAST(YEAR_MONTH // 100 AS VARCHAR) || '-' || lpad(CAST(YEAR_MONTH % 100 AS VARCHAR), 2, '0') AS month_label,
       count(*) AS transaction_count
FROM {_TX} WHERE YEAR_MONTH IS NOT NULL GROUP BY YEAR_MONTH
ORDER BY transaction_count DESC, YEAR_MONTH LIMIT 3
"""

BRANCH_TYPE_TOTALS_SQL = f"""
SELECT BRANCH_CODE, TRANSACTION_TYPE, count(*) AS transaction_count,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value,
       CAST(row_number() OVER (PARTITION BY TRANSACTION_TYPE
            ORDER BY sum(TRANSACTION_VALUE) DESC NULLS LAST, BRANCH_CODE ASC NULLS LAST) AS INTEGER) AS type_rank
FROM {_TX} GROUP BY BRANCH_CODE, TRANSACTION_TYPE
"""

TOP_BRANCHES_BY_TYPE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, BRANCH_CODE ASC NULLS LAST) AS INTEGER) AS rank,
       BRANCH_CODE, total_value, '$' || format('{{:,.2f}}', CAST(total_value AS DOUBLE)) AS amount_label
FROM (SELECT BRANCH_CODE, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
      FROM {_TX} WHERE TRANSACTION_TYPE = 'Healthcare' GROUP BY BRANCH_CODE)
ORDER BY total_value DESC NULLS LAST, BRANCH_CODE ASC NULLS LAST LIMIT 3
"""

MONTHLY_TYPE_VOLUME_SQL = f"""
SELECT CASE grouping(YEAR_MONTH, TRANSACTION_TYPE) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       YEAR_MONTH, TRANSACTION_TYPE, count(*) AS transaction_count,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM {_TX} WHERE YEAR_MONTH IS NOT NULL
GROUP BY ROLLUP (YEAR_MONTH, TRANSACTION_TYPE)
"""

SPEND_BY_CUSTOMER_STATE_SQL = f"""
SELECT c.CUST_STATE, count(DISTINCT c.SSN) AS customers, count(*) AS transaction_count,
       CAST(sum(t.TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value,
       CAST(sum(t.TRANSACTION_VALUE) AS DOUBLE) / nullif(count(t.TRANSACTION_VALUE), 0) AS avg_value
FROM {_TX} t JOIN ({CURRENT_CUSTOMERS_SQL}) c ON t.CUST_SSN = c.SSN
GROUP BY c.CUST_STATE
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT s.SSN, count(t.CUST_SSN) AS transaction_count, count(DISTINCT t.CREDIT_CARD_NO) AS card_count,
       CAST(sum(t.TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value,
       min(t.TIMEID) AS first_timeid, max(t.TIMEID) AS last_timeid
FROM (SELECT DISTINCT SSN FROM cardholder_raw) s LEFT JOIN {_TX} t ON t.CUST_SSN = s.SSN
GROUP BY s.SSN
"""

TRANSACTIONS_ENRICHED_SQL = f"""
WITH b AS (
  SELECT BRANCH_CODE, BRANCH_STATE, BRANCH_ZIP FROM ({CLEAN_BRANCHES_SQL})
  QUALIFY row_number() OVER (PARTITION BY BRANCH_CODE ORDER BY LAST_UPDATED DESC NULLS LAST,
      BRANCH_NAME NULLS LAST, BRANCH_STREET NULLS LAST, BRANCH_CITY NULLS LAST, BRANCH_STATE NULLS LAST,
      BRANCH_ZIP NULLS LAST, BRANCH_PHONE NULLS LAST) = 1),
c AS (SELECT SSN, CUST_STATE, LAST_NAME || ' ' || MIDDLE_NAME || ' ' || FIRST_NAME AS full_name
      FROM ({CURRENT_CUSTOMERS_SQL}))
SELECT t.*, b.BRANCH_STATE, b.BRANCH_ZIP, c.CUST_STATE, c.full_name
FROM {_TX} t LEFT JOIN b ON t.BRANCH_CODE = b.BRANCH_CODE LEFT JOIN c ON t.CUST_SSN = c.SSN
"""

BRANCH_MONTHLY_ACTIVITY_SQL = f"""
SELECT BRANCH_CODE, YEAR_MONTH, transaction_count, distinct_cards, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY YEAR_MONTH) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER (PARTITION BY YEAR_MONTH) AS DOUBLE)
       END AS share_of_month
FROM (SELECT BRANCH_CODE, YEAR_MONTH, count(*) AS transaction_count, count(DISTINCT CREDIT_CARD_NO) AS distinct_cards,
             CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
      FROM {_TX} WHERE YEAR_MONTH IS NOT NULL GROUP BY BRANCH_CODE, YEAR_MONTH)
"""

CARD_SPEND_ALERTS_SQL = f"""
SELECT CREDIT_CARD_NO, TIMEID, txn_count, day_total, usual_day, CAST(day_total AS DOUBLE) / usual_day AS ratio
FROM (SELECT *, CAST(sum(day_total) OVER (PARTITION BY CREDIT_CARD_NO) AS DOUBLE)
                 / count(day_total) OVER (PARTITION BY CREDIT_CARD_NO) AS usual_day
      FROM (SELECT CREDIT_CARD_NO, TIMEID, count(*) AS txn_count,
                   CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS day_total
            FROM (SELECT * FROM {_TX} QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY CREDIT_CARD_NO) = 1)
            WHERE TIMEID IS NOT NULL GROUP BY CREDIT_CARD_NO, TIMEID))
WHERE usual_day > 0 AND CAST(day_total AS DOUBLE) / usual_day >= 3.0 AND day_total >= 500
"""
