"""Monthly billing: totals, printable statements and the month-end run.

A bill is the plain sum of a card's transactions in a calendar month, as
DECIMAL(18,2), with no fees, interest or carried balance. Rows with a NULL
YEAR_MONTH belong to no month and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake.plans import cleaning
from cardlake.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from cardlake.sources.store import TableStore

BILL_KEYS = ["CREDIT_CARD_NO", "YEAR_MONTH"]


def bill_totals(transactions: DataFrame) -> DataFrame:
    """One row per card and month with its line count and exact total."""
    return (transactions.where(F.col("YEAR_MONTH").isNotNull())
            .groupBy(*BILL_KEYS)
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_bill"))
            .select(*BILL_KEYS, cf.month_year_text("YEAR_MONTH").alias("month_year"), "line_count", "total_bill"))


LINE_TYPE = ("STRUCT<TRANSACTION_ID: BIGINT, TIMEID: STRING, amount: STRING, TRANSACTION_TYPE: STRING>")


def bill_statements(transactions: DataFrame) -> DataFrame:
    """One statement per card and month: total as dollars, then every line, newest first.

    Lines are gathered with a partial (map-side) aggregation and sorted inside
    the group; ``statement`` is the printable text of header and lines.
    """
    line = F.struct(
        F.col("TIMEID").alias("t"), F.col("TRANSACTION_ID").alias("i"),
        F.struct(
            F.col("TRANSACTION_ID"), F.col("TIMEID"),
            F.when(F.col("TRANSACTION_VALUE").isNotNull(), cf.dollars("TRANSACTION_VALUE")).alias("amount"),
            F.col("TRANSACTION_TYPE"),
        ).alias("line"),
    )
    grouped = (transactions.where(F.col("YEAR_MONTH").isNotNull())
               .groupBy(*BILL_KEYS)
               .agg(F.sum("TRANSACTION_VALUE").cast("decimal(18,2)").alias("total_bill"),
                    F.collect_list(line).alias("raw_lines")))
    lines = F.transform(F.sort_array("raw_lines", asc=False), lambda x: x["line"])
    out = grouped.select(
        *BILL_KEYS,
        F.when(F.col("total_bill").isNotNull(), cf.dollars("total_bill")).alias("total_text"),
        lines.alias("lines"),
    )
    header = F.concat_ws(
        "\n",
        F.concat(F.lit("Card: "), F.col("CREDIT_CARD_NO")),
        F.concat(F.lit("Month: "), cf.month_year_text("YEAR_MONTH")),
        F.concat(F.lit("Total: "), F.coalesce(F.col("total_text"), F.lit("-"))),
    )
    body = F.array_join(F.transform("lines", lambda x: F.concat_ws(
        "  ", x["TRANSACTION_ID"].cast("string"), F.coalesce(x["TIMEID"], F.lit("-")),
        F.coalesce(x["amount"], F.lit("-")), F.coalesce(x["TRANSACTION_TYPE"], F.lit("-")))), "\n")
    return out.withColumn("statement", F.concat_ws("\n", header, body))


def monthly_billing_run(spark: SparkSession, source_dir: str, month: int | None = None,
                        store: TableStore | None = None, output_dir: str | None = None) -> DataFrame:
    """Month-end billing: write one month's totals and statements, replacing only that month.

    ``month`` is a YEAR_MONTH and defaults to the largest present. Late rows dated
    in the month count whenever they arrived. Outputs are partitioned by
    YEAR_MONTH, so a rerun replaces that month, also by nothing, and leaves
    other months untouched.
    """
    tx = cleaning.transactions(spark, source_dir)
    if month is None:
        month = tx.agg(F.max("YEAR_MONTH")).first()[0] or 0
    month_tx = cleaning.transactions(spark, source_dir, months=(month, month)).where(F.col("YEAR_MONTH") == F.lit(month))
    totals = bill_totals(month_tx)
    statements = bill_statements(month_tx)
    if output_dir is None:
        output_dir = (store or TableStore.for_source(spark, source_dir)).table_dir("billing")
    for name, df in (("totals", totals), ("statements", statements)):
        # The month's own folder: it is replaced even when no rows are left.
        df.drop("YEAR_MONTH").write.mode("overwrite").parquet(f"{output_dir}/{name}/YEAR_MONTH={month}")
    written_totals = spark.read.parquet(f"{output_dir}/totals").where(F.col("YEAR_MONTH") == F.lit(month))
    written_text = (spark.read.parquet(f"{output_dir}/statements").where(F.col("YEAR_MONTH") == F.lit(month))
                    .select(*BILL_KEYS, "total_text"))
    return (written_totals.join(written_text, BILL_KEYS, "left")
            .select(*BILL_KEYS, "month_year", "line_count", "total_bill", "total_text"))


def closing_points(transactions: DataFrame) -> DataFrame:
    """Per month, the smallest TRANSACTION_ID of any later month, after which its bills are out; none for the last one."""
    first = (transactions.where(F.col("YEAR_MONTH").isNotNull()).groupBy("YEAR_MONTH")
             .agg(F.min("TRANSACTION_ID").alias("first_id")))
    # One row per month, so a single task orders them.
    later = Window.orderBy(F.desc("YEAR_MONTH")).rowsBetween(Window.unboundedPreceding, -1)
    return first.select("YEAR_MONTH", F.min("first_id").over(later).alias("billed_at"))


def late_bill_corrections(transactions: DataFrame) -> DataFrame:
    """Bills that late transactions have changed: what was issued, what came late and the corrected total.

    A month is billed when the first transaction of any later month arrives, in
    order of TRANSACTION_ID. Rows of the month with a greater id are late.
    Copies count each time, NULL amounts count as rows without value.
    """
    late = F.coalesce(F.col("TRANSACTION_ID") > F.col("billed_at"), F.lit(False))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("TRANSACTION_VALUE"))), F.lit(0)).cast("decimal(18,2)")

    bills = (transactions.join(F.broadcast(closing_points(transactions)), "YEAR_MONTH").groupBy(*BILL_KEYS)
             .agg(F.count_if(~late).alias("issued_count"), total(~late).alias("issued_total"),
                  F.count_if(late).alias("late_count"), total(late).alias("late_total")))
    return bills.where(F.col("late_count") > 0).withColumn(
        "corrected_total", (F.col("issued_total") + F.col("late_total")).cast("decimal(18,2)"))


def card_bill(spark: SparkSession, source_dir: str, card: str, month: int) -> DataFrame:
    """The statement of one card for one month (a YEAR_MONTH); no row without transactions."""
    tx = cleaning.transactions(spark, source_dir, months=(month, month))
    return bill_statements(tx.where((F.col("CREDIT_CARD_NO") == card) & (F.col("YEAR_MONTH") == month)))


def bill_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bill_totals(cleaning.transactions(spark, source_dir))


def bill_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bill_statements(cleaning.transactions(spark, source_dir))


def late_bill_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_bill_corrections(cleaning.transactions(spark, source_dir))


_MONTH_YEAR_SQL = "lpad(CAST(YEAR_MONTH % 100 AS VARCHAR), 2, '0') || '-' || CAST(YEAR_MONTH // 100 AS VARCHAR)"

BILL_TOTALS_SQL = f"""
SELECT CREDIT_CARD_NO, YEAR_MONTH, {_MONTH_YEAR_SQL} AS month_year,
       count(*) AS line_count, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_bill
FROM ({CLEAN_TRANSACTIONS_SQL})
WHERE YEAR_MONTH IS NOT NULL
GROUP BY CREDIT_CARD_NO, YEAR_MONTH
"""

MONTHLY_BILLING_RUN_SQL = f"""
SELECT *, CASE WHEN total_bill IS NOT NULL THEN '$' || CAST(total_bill AS VARCHAR) END AS total_text
FROM ({BILL_TOTALS_SQL})
WHERE YEAR_MONTH = (SELECT max(YEAR * 100 + MONTH) FROM card_txn_raw)
"""

LATE_BILL_CORRECTIONS_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE YEAR_MONTH IS NOT NULL),
m AS (SELECT a.YEAR_MONTH, (SELECT min(TRANSACTION_ID) FROM t b WHERE b.YEAR_MONTH > a.YEAR_MONTH) AS billed_at
      FROM (SELECT DISTINCT YEAR_MONTH FROM t) a),
s AS (SELECT t.*, coalesce(TRANSACTION_ID > billed_at, false) AS late FROM t JOIN m ON t.YEAR_MONTH = m.YEAR_MONTH)
SELECT CREDIT_CARD_NO, YEAR_MONTH,
       count(*) FILTER (WHERE NOT late) AS issued_count,
       coalesce(sum(TRANSACTION_VALUE) FILTER (WHERE NOT late), 0) AS issued_total,
       count(*) FILTER (WHERE late) AS late_count,
       coalesce(sum(TRANSACTION_VALUE) FILTER (WHERE late), 0) AS late_total,
       coalesce(sum(TRANSACTION_VALUE), 0) AS corrected_total
FROM s GROUP BY CREDIT_CARD_NO, YEAR_MONTH HAVING count(*) FILTER (WHERE late) > 0
"""
