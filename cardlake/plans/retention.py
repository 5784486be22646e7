"""Customer retention by the month of the first transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.plans import cleaning
from cardlake.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from cardlake.sources.tables import read_source


def _as_year_month(month):
    """yyyyMM of a month counted from year 0."""
    return (F.floor((month - 1) / 12) * 100 + (month - 1) % 12 + 1).cast("int")


def customer_retention(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first transactions and later month, how many of those customers are active.

    Only transactions of known customers in real months count. Months without
    activity have a row too, up to the last month of all. Rows are reduced to one
    per customer and month first, so neither copies nor busy customers matter.
    """
    month = F.floor(F.col("YEAR_MONTH") / 100) * 12 + F.col("YEAR_MONTH") % 100
    active = (transactions.where((F.col("YEAR_MONTH") % 100).between(1, 12)).select(F.col("CUST_SSN").alias("SSN"), month.alias("month"))
              .distinct().join(customers.select("SSN").distinct(), "SSN", "left_semi"))
    counts = (active.withColumn("first", F.min("month").over(Window.partitionBy("SSN")))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")))
    # One row per pair of months from here on.
    last = F.max("month").over(Window.partitionBy(F.lit(1)))
    starts = counts.withColumn("last", last).where("month = first").select("first", "last", F.col("active").alias("customers"))
    grid = starts.select("first", "customers", F.explode(F.sequence("first", "last")).alias("month"))
    count = F.coalesce("active", F.lit(0)).cast("bigint")
    return (grid.join(counts, ["first", "month"], "left")
            .select(_as_year_month(F.col("first")).alias("first_month"), (F.col("month") - F.col("first")).cast("int").alias("months_since"),
                    "customers", count.alias("active"), (count / F.col("customers")).alias("retention")))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_retention(cleaning.transactions(spark, source_dir), read_source(spark, source_dir, "cardholder_raw"))


CUSTOMER_RETENTION_SQL = f"""
WITH counted AS (
    SELECT DISTINCT CUST_SSN, make_date(YEAR_MONTH // 100, YEAR_MONTH % 100, 1) AS month FROM ({CLEAN_TRANSACTIONS_SQL})
    WHERE YEAR_MONTH % 100 BETWEEN 1 AND 12 AND CUST_SSN IN (SELECT SSN FROM cardholder_raw)),
firsts AS (SELECT CUST_SSN, min(month) AS first FROM counted GROUP BY CUST_SSN),
months AS (SELECT first, count(*) AS customers, unnest(generate_series(first, (SELECT max(month) FROM counted), INTERVAL 1 MONTH)) AS month
           FROM firsts GROUP BY first)
SELECT CAST(strftime(m.first, '%Y%m') AS INT) AS first_month, CAST(date_diff('month', m.first, m.month) AS INT) AS months_since, m.customers,
       count(c.CUST_SSN) AS active, count(c.CUST_SSN) / m.customers AS retention
FROM months m LEFT JOIN (SELECT * FROM counted JOIN firsts USING (CUST_SSN)) c ON c.first = m.first AND c.month = m.month
GROUP BY m.first, m.month, m.customers
"""
