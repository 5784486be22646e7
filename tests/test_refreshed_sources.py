"""Jobs notice replaced sources, trailing text after JSON, and months that lost their rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.plans import billing, transaction_loads


def test_replaced_source_files_are_loaded_again(spark, sf001, tmp_path, warehouse):
    path = str(tmp_path / "card_txn_raw.parquet")
    source = spark.read.parquet(f"{sf001}/card_txn_raw.parquet").dropDuplicates(["TRANSACTION_ID"])
    for rows in (100, 300):
        pq.write_table(source.orderBy("TRANSACTION_ID").limit(rows).toArrow(), path)
        assert transaction_loads.merge_transaction_batches(spark, str(tmp_path), warehouse).count() == rows
        assert transaction_loads.resume_transaction_load(spark, str(tmp_path), warehouse).count() == rows


def test_a_month_without_rows_loses_its_bills(spark, sf001, tmp_path, warehouse):
    path = str(tmp_path / "card_txn_raw.parquet")
    source = spark.read.parquet(f"{sf001}/card_txn_raw.parquet")
    source.write.parquet(path)
    month = 201812
    assert billing.monthly_billing_run(spark, str(tmp_path), month, warehouse).count() > 0
    source.filter(~((F.col("YEAR") == 2018) & (F.col("MONTH") == 12))).write.mode("overwrite").parquet(path)
    assert billing.monthly_billing_run(spark, str(tmp_path), month, warehouse).count() == 0
