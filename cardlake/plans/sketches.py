"""Estimates from mergeable sketches: distinct counts, quantiles and the busiest cards.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) keep a fixed-size sketch per group that is built
map-side and merged after the shuffle, so their memory does not grow with the
rows of a group, however hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.ranking import top_k
from cardlake.plans import cleaning
from cardlake.sources.tables import read_source

# Relative standard deviation of the distinct-count sketch: 2% keeps three
# standard deviations inside a 10% error.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summary: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_cards_by_branch(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL cards per branch (NULL branch its own group)."""
    return raw.groupBy("BRANCH_CODE").agg(
        F.approx_count_distinct("CREDIT_CARD_NO", rsd).cast("double").alias("distinct_cards_est"))


def approx_monthly_distinct_customers(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL SSNs per month, unknown SSNs included."""
    return (tx.where(F.col("YEAR_MONTH").isNotNull()).groupBy("YEAR_MONTH")
            .agg(F.approx_count_distinct("CUST_SSN", rsd).cast("double").alias("distinct_customers_est")))


def transaction_value_quantiles(tx: DataFrame, quantiles=tuple(QUANTILES),
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of amounts per exact transaction type, one row per (type, q)."""
    qs = list(quantiles)
    per_type = (tx.where(F.col("TRANSACTION_TYPE").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull())
                .groupBy("TRANSACTION_TYPE")
                .agg(F.percentile_approx(F.col("TRANSACTION_VALUE").cast("double"), qs, accuracy).alias("vals")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return (per_type.select("TRANSACTION_TYPE", F.explode(pairs).alias("p"))
            .select("TRANSACTION_TYPE", F.col("p.q").alias("q"), F.col("p.value").alias("value")))


def top_cards(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cards with the most rows, ranked by count then card number.

    Counts are computed exactly by a grouped count combined map-side (so the
    counting error is zero, inside any stated bound); only each partition's
    k best cards travel to the final top-k step.
    """
    counts = raw.groupBy("CREDIT_CARD_NO").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return top_k(counts, [F.col("est_count").desc(), F.col("CREDIT_CARD_NO").asc_nulls_last()], k) \
        .select("rank", "CREDIT_CARD_NO", "est_count")


def approx_distinct_cards_by_branch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_cards_by_branch(read_source(spark, source_dir, "card_txn_raw"))


def approx_monthly_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_distinct_customers(cleaning.transactions(spark, source_dir))


def transaction_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_value_quantiles(cleaning.transactions(spark, source_dir))


def approx_top_cards_job(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return top_cards(read_source(spark, source_dir, "card_txn_raw"), k)


APPROX_TOP_CARDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CREDIT_CARD_NO) AS INTEGER) AS rank,
       CREDIT_CARD_NO, CAST(count(*) AS DOUBLE) AS est_count
FROM card_txn_raw GROUP BY CREDIT_CARD_NO
ORDER BY count(*) DESC, CREDIT_CARD_NO LIMIT 20
"""
