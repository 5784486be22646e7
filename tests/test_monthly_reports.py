"""Reports kept current by month."""

import os

import pytest
from pyspark.sql import functions as F

from cardlake.plans import cleaning, monthly_reports
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


def files(warehouse):
    """The stored result files of each month."""
    found = {}
    for folder, _, names in os.walk(warehouse.table_dir(monthly_reports.TOTALS_TABLE)):
        if "YEAR_MONTH=" in folder:
            found[folder.rsplit("=", 1)[1]] = {name for name in names if name.endswith(".parquet")}
    return found


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 0]])
def test_deliveries_give_the_reports_of_all_rows(spark, sf001, warehouse, order):
    transactions = cleaning.transactions(spark, sf001)
    part = F.pmod(F.xxhash64("TRANSACTION_ID"), F.lit(3))
    for n in order:
        reports = monthly_reports.refresh_monthly_reports(warehouse, transactions.where(part == n), str(n))
    assert_same_rows(rows_of_spark(reports), rows_of_sql(sf001, monthly_reports.MONTHLY_REPORTS_SQL))


def test_a_late_row_changes_its_own_month(spark, sf001, warehouse):
    transactions = cleaning.transactions(spark, sf001)
    monthly_reports.add_delivery(warehouse, transactions, "all")
    before = files(warehouse)
    late = transactions.where("YEAR_MONTH is not null").orderBy("TRANSACTION_ID").limit(1)
    monthly_reports.add_delivery(warehouse, late, "late")
    after = files(warehouse)
    assert before.keys() == after.keys() and len(before) > 2
    assert [month for month in before if before[month] != after[month]] == [str(late.first().YEAR_MONTH)]
    total = monthly_reports.monthly_totals(warehouse).agg(F.sum("transaction_count")).first()[0]
    assert total == transactions.count() + 1


def test_no_deliveries(warehouse):
    assert monthly_reports.save_monthly_reports(warehouse).count() == 0
