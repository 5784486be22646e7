"""Billing, batch lookups and their plans, on small hand-built rows and on the sample tables."""

import datetime

from pyspark.sql import functions as F

from cardlake.plans import billing, cleaning
from cardlake.plans.loading import load_card_transactions

TX = ("CREDIT_CARD_NO string, CUST_SSN bigint, BRANCH_CODE bigint, TRANSACTION_TYPE string, "
      "TRANSACTION_VALUE decimal(18,2), TRANSACTION_ID bigint, TIMEID string, YEAR_MONTH int")
REQ = ("REQUEST_ID bigint, REQUEST_KIND string, ZIP_CODE string, MONTH_YEAR string, CARD_NO string, "
       "SSN_TEXT string, START_DATE string, END_DATE string, REQUESTED_AT timestamp")
BR = ("BRANCH_CODE bigint, BRANCH_NAME string, BRANCH_STREET string, BRANCH_CITY string, BRANCH_STATE string, "
      "BRANCH_ZIP string, BRANCH_PHONE string, LAST_UPDATED timestamp")
NOW = datetime.datetime(2024, 1, 1)


def tx(spark, rows):
    return spark.createDataFrame(rows, TX)


def test_exact_totals(spark):
    from decimal import Decimal as D
    t = tx(spark, [("c1", 1, 1, "Bills", D("0.10"), 1, "20180701", 201807),
                   ("c1", 1, 1, "Gas", D("0.20"), 2, "20180702", 201807),
                   ("c1", 1, 1, "Gas", None, 3, "20180703", 201807),
                   ("c1", 1, 1, "Gas", D("-5.00"), 4, "20180801", 201808),
                   ("c2", 1, 1, "Gas", None, 5, "20180801", 201808),
                   ("c2", 1, 1, "Gas", D("1.00"), 6, None, None)])
    got = {(r.CREDIT_CARD_NO, r.YEAR_MONTH): (r.month_year, r.line_count, r.total_bill)
           for r in billing.bill_totals(t).collect()}
    assert got == {("c1", 201807): ("07-2018", 3, D("0.30")), ("c1", 201808): ("08-2018", 1, D("-5.00")),
                   ("c2", 201808): ("08-2018", 1, None)}
    st = {(r.CREDIT_CARD_NO, r.YEAR_MONTH): r for r in billing.bill_statements(t).collect()}
    s = st[("c1", 201807)]
    assert s.total_text == "$0.30"
    assert [(line.TRANSACTION_ID, line.amount) for line in s.lines] == [(3, None), (2, "$0.20"), (1, "$0.10")]
    assert "07-2018" in s.statement and "$0.30" in s.statement
    assert st[("c2", 201808)].total_text is None


def test_statements_agree_with_totals(spark, sf01):
    t = cleaning.transactions(spark, sf01)
    totals = billing.bill_totals(t).select("CREDIT_CARD_NO", "YEAR_MONTH", "line_count", "total_bill")
    st = billing.bill_statements(t).select("CREDIT_CARD_NO", "YEAR_MONTH", F.size("lines").alias("n"), "total_text")
    joined = totals.join(st, ["CREDIT_CARD_NO", "YEAR_MONTH"], "full")
    bad = joined.where((F.col("n") != F.col("line_count"))
                       | ~F.concat(F.lit("$"), F.col("total_bill").cast("string")).eqNullSafe(F.col("total_text")))
    assert bad.count() == 0 and joined.count() == totals.count()


def test_billing_rerun_replaces_only_its_month(spark, sf001, tmp_path):
    out = str(tmp_path / "billing")
    first = billing.monthly_billing_run(spark, sf001, month=201807, output_dir=out).count()
    billing.monthly_billing_run(spark, sf001, month=201808, output_dir=out)
    again = billing.monthly_billing_run(spark, sf001, month=201807, output_dir=out).count()
    months = {r[0] for r in spark.read.parquet(out + "/totals").select("YEAR_MONTH").distinct().collect()}
    assert first == again and months == {201807, 201808}
    assert spark.read.parquet(out + "/totals").where("YEAR_MONTH = 201807").count() == first


def test_billing_run_defaults_to_latest_month_and_writes_statements(spark, sf001, tmp_path):
    out = str(tmp_path / "billing")
    rows = billing.monthly_billing_run(spark, sf001, output_dir=out).collect()
    latest = cleaning.transactions(spark, sf001).agg(F.max("YEAR_MONTH")).first()[0]
    assert rows and {r.YEAR_MONTH for r in rows} == {latest}
    statements = spark.read.parquet(out + "/statements").where(F.col("YEAR_MONTH") == latest)
    assert statements.count() == len(rows)
    assert all(r.total_text == (None if r.total_bill is None else f"${r.total_bill}") for r in rows)
