"""Report rankings and their tie-breaks on small hand-built rows.

Names, SSNs and card numbers below are made up for the tests.
"""

import datetime
from decimal import Decimal as D

from cardlake.plans import analytics

CUST = ("SSN bigint, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
        "CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, CUST_PHONE string, "
        "CUST_EMAIL string, LAST_UPDATED timestamp, FULL_STREET_ADDRESS string")
TX = ("CREDIT_CARD_NO string, CUST_SSN bigint, BRANCH_CODE bigint, TRANSACTION_TYPE string, "
      "TRANSACTION_VALUE decimal(18,2), TRANSACTION_ID bigint, TIMEID string, YEAR_MONTH int")
NOW = datetime.datetime(2024, 1, 1)


def customers(spark, states):
    return spark.createDataFrame(
        [(i, "A", "B", "C", f"c{i}", None, s, None, None, None, None, NOW, "") for i, s in enumerate(states)], CUST)


def test_top_states_tie_break_at_cut(spark):
    states = [f"S{chr(65 + i)}" for i in range(25) for _ in range(2)] + ["SZ"] * 5 + [None] * 5
    top = analytics.top_states(customers(spark, states), 10).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [(r.CUST_STATE, r.customer_count) for r in top[:3]] == [("SZ", 5), (None, 5), ("SA", 2)]
    assert top[-1].CUST_STATE == "SH"
    d = analytics.distinct_states(customers(spark, states), 10).first()
    assert (d.shown_states, d.all_states) == (9, 26)


def test_top_customers_two_cards_null_middle_unknown_ssn(spark):
    cust = spark.createDataFrame([
        (1, "Ana", None, "Lee", "4000000000001111", None, "OR", None, None, None, None, NOW, ""),
        (1, "Ana", None, "Lee", "4000000000002222", None, "OR", None, None, None, None, NOW, ""),
        (2, "Bo", "q", "Kim", "4000000000003333", None, "CT", None, None, None, None, NOW, ""),
    ], CUST)
    tx = spark.createDataFrame([
        ("4000000000001111", 1, 1, "Gas", D("10.00"), 1, "20180101", 201801),
        ("4000000000002222", 1, 1, "Gas", D("20.00"), 2, "20180101", 201801),
        ("4000000000003333", 2, 1, "Gas", D("1234.50"), 3, "20180101", 201801),
        ("4000000000003333", 2, 1, "Gas", None, 4, "20180101", 201801),
        ("4000000000009999", 9, 1, "Gas", D("99999.00"), 5, "20180101", 201801),
        ("4000000000008888", None, 1, "Gas", D("99999.00"), 6, "20180101", 201801),
    ], TX)
    top = analytics.top_customers_by_spend(tx, cust, 10).collect()
    assert [(r.rank, r.CREDIT_CARD_NO, r.total, r.full_name, r.amount_label) for r in top] == [
        (1, "4000000000003333", D("1234.50"), "Kim q Bo", "$1,234.50"),
        (2, "4000000000002222", D("20.00"), None, "$20.00"),
        (3, "4000000000001111", D("10.00"), None, "$10.00")]
    labels = analytics.masked_card_labels(analytics.top_customers_by_spend(tx, cust, 10)).collect()
    assert [r.label for r in labels] == ["****3333\nKim q Bo", None, None]


def test_type_counts_rank_nulls_last(spark):
    tx = spark.createDataFrame([("c", 1, 1, t, D("1.00"), i, "20180101", 201801)
                                for i, t in enumerate(["Bills", "bills", "Bills ", None, "Gas", "Gas"])], TX)
    rows = analytics.transaction_type_counts(tx).orderBy("rank").collect()
    assert [(r.TRANSACTION_TYPE, r.transaction_count, r.rank) for r in rows] == [
        ("Gas", 2, 1), ("Bills", 1, 2), ("Bills ", 1, 3), ("bills", 1, 4), (None, 1, 5)]
    assert analytics.distinct_transaction_types(tx).first()[0] == 4


def test_branch_ranks_match_top_branches(spark, sf01):
    from cardlake.plans import cleaning
    t = cleaning.transactions(spark, sf01)
    ranked = {(r.rank, r.BRANCH_CODE, r.total_value) for r in analytics.top_branches_by_type(t, "Gas", 3).collect()}
    via_all = {(r.type_rank, r.BRANCH_CODE, r.total_value) for r in
               analytics.branch_type_totals(t).where("TRANSACTION_TYPE = 'Gas' AND type_rank <= 3").collect()}
    assert ranked == via_all


def test_monthly_rollup_sums(spark, sf01):
    from pyspark.sql import functions as F
    from cardlake.plans import cleaning
    vol = analytics.monthly_type_volume(cleaning.transactions(spark, sf01))
    types = vol.where("level = 'type'").groupBy("YEAR_MONTH").agg(F.sum("transaction_count").alias("n"),
                                                                    F.sum("total_value").alias("v"))
    months = vol.where("level = 'month'").select("YEAR_MONTH", "transaction_count", "total_value")
    bad = types.join(months, "YEAR_MONTH").where("n != transaction_count OR v != total_value")
    assert bad.count() == 0
    assert vol.where("level = 'all'").count() == 1
