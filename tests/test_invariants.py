"""Invariants across jobs on the sample tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.plans import analytics, cleaning


def test_cleaning_keeps_row_counts(spark, sf01):
    for clean, table in [(cleaning.branches, "branch_master"), (cleaning.cardholders, "cardholder_raw"),
                         (cleaning.transactions, "card_txn_raw")]:
        assert clean(spark, sf01).count() == spark.read.parquet(f"{sf01}/{table}.parquet").count()


def test_type_counts_sum_to_fact_count(spark, sf01):
    tx = cleaning.transactions(spark, sf01)
    total = analytics.transaction_type_counts(tx).agg(F.sum("transaction_count")).first()[0]
    assert total == tx.count()


def test_case_insensitive_type_filter(spark):
    schema = ("CREDIT_CARD_NO string, CUST_SSN bigint, BRANCH_CODE bigint, TRANSACTION_TYPE string, "
              "TRANSACTION_VALUE decimal(18,2), TRANSACTION_ID bigint, TIMEID string, YEAR_MONTH int")
    tx = spark.createDataFrame([("c", 1, 1, "Healthcare", Decimal("1.00"), 1, "20180101", 201801),
                                ("c", 1, 2, "HEALTHCARE", Decimal("5.00"), 2, "20180101", 201801)], schema)
    exact = analytics.top_branches_by_type(tx).collect()
    loose = analytics.top_branches_by_type(tx, ignore_case=True).collect()
    assert [r.BRANCH_CODE for r in exact] == [1] and [r.BRANCH_CODE for r in loose] == [2, 1]
