"""Jobs for chosen months read only those months, and lose no row by it."""

import pytest
from pyspark.sql import functions as F

from cardlake import __main__ as cli
from cardlake import schemas
from cardlake.plans import billing, cleaning, transaction_loads


def test_month_filter_keeps_every_row_of_the_months(spark, tmp_path):
    # Made-up dates, some of them no real months.
    dates = [(2017, 12), (2018, 1), (2018, 6), (2018, 13), (2019, 1), (2017, 106), (2019, -94), (None, 6), (2018, None)]
    made = spark.createDataFrame([(i, *date) for i, date in enumerate(dates)], "TRANSACTION_ID long, YEAR long, MONTH long")
    kinds = spark.createDataFrame([], schemas.RAW_TRANSACTION).schema
    made.select(*[(F.col(f.name) if f.name in made.columns else F.lit("1")).cast(f.dataType).alias(f.name) for f in kinds]
                ).write.parquet(f"{tmp_path}/card_txn_raw.parquet")
    whole = cleaning.transactions(spark, str(tmp_path)).collect()
    for months in [(201806, 201806), (201712, 201801), (201801, 201812)]:
        inside = cleaning.transactions(spark, str(tmp_path), months=months).where(f"YEAR_MONTH BETWEEN {months[0]} AND {months[1]}")
        assert sorted(r.TRANSACTION_ID for r in inside.collect()) == sorted(
            r.TRANSACTION_ID for r in whole if r.YEAR_MONTH and months[0] <= r.YEAR_MONTH <= months[1])


def test_one_card_is_billed_from_the_command_line(spark, sf001, tmp_path):
    bill = billing.bill_totals_job(spark, sf001).where("total_bill > 0").orderBy("CREDIT_CARD_NO", "YEAR_MONTH").first()
    cli.main(["plans.billing:card_bill", sf001, "--save", f"{tmp_path}/bill",
              "--set", f"card={bill.CREDIT_CARD_NO}", "--set", f"month={bill.YEAR_MONTH}"])
    [saved] = spark.read.parquet(f"{tmp_path}/bill").collect()
    assert saved.total_text == f"${bill.total_bill}" and len(saved.lines) == bill.line_count


def test_files_are_grouped_by_bytes():
    versions = [{"path": str(i), "length": n} for i, n in enumerate([5, 5, 1, 20, 3])]
    assert [[v["length"] for v in g] for g in transaction_loads.file_groups(versions, 10)] == [[5, 5], [1], [20], [3]]
    assert transaction_loads.file_groups([], 10) == []
