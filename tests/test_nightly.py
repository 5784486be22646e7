"""The nightly run and the trusted transaction table."""

from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.plans import loading, nightly, trusted
from tests.oracle import assert_same_rows, rows_of_spark


def write_sources(spark, folder):
    """One transaction, branch and loan page, and three customers, two of whom move to another state."""
    holders = [(100000001 + i, "Ann", "bo", "Cole", f"400000000000000{i}", None, "Elm", "Rye", "NY", "USA", "10001", "5550143", None, None)
               for i in range(3)]
    edits = [(1, 100000001, "CUST_STATE", "OH", None), (2, 100000002, "CUST_STATE", "OH", None), (3, 100000001, "LAST_NAME", "Dale", None)]
    tables = {
        "cardholder_raw": (holders, schemas.RAW_CARDHOLDER),
        "profile_edits": (edits, schemas.PROFILE_EDIT),
        "branch_master": ([(1, "B", "S", "C", "NY", "2100", "5550143000", None)], schemas.RAW_BRANCH),
        "card_txn_raw": ([("4000000000000000", 1, 7, 2018, 100000001, 1, "Gas", 2.5, 1)], schemas.RAW_TRANSACTION),
        "loan_feed_pages": ([(1, "page", 200, None, '[{"Application_ID": "a", "Application_Status": "Y"}]')], schemas.LOAN_FEED_PAGE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_reports_show_edits_and_reruns_change_nothing(spark, warehouse, tmp_path):
    write_sources(spark, tmp_path)
    first = rows_of_spark(nightly.nightly_warehouse_run(spark, str(tmp_path), warehouse))
    states = [row[2:] for row in sorted(first) if row[0] == "top_states"]
    assert states == [("OH", 2.0), ("NY", 1.0)]
    assert [row[2] for row in first if row[0] == "top_customers"] == ["****0000\nDale bo Ann"]
    tables = [loading.BRANCH_TABLE, loading.TRANSACTION_TABLE, loading.CUSTOMER_TABLE, "loan_application", nightly.COUNTS_TABLE]
    before = [rows_of_spark(warehouse.read(name)) for name in tables]
    assert warehouse.read(nightly.COUNTS_TABLE).where("ok").count() == 3
    assert_same_rows(rows_of_spark(nightly.nightly_warehouse_run(spark, str(tmp_path), warehouse)), first)
    for name, rows in zip(tables, before):
        assert_same_rows(rows_of_spark(warehouse.read(name)), rows)


def test_each_purchase_is_trusted_or_quarantined_once(spark, sf001, warehouse):
    both = trusted.trusted_transactions(spark, sf001, warehouse)
    good, bad = trusted.trusted_table(warehouse), trusted.quarantined_rows(warehouse)
    ids = good.select("TRANSACTION_ID").unionAll(bad.select("TRANSACTION_ID"))
    wanted = spark.read.parquet(f"{sf001}/card_txn_raw.parquet").select("TRANSACTION_ID").distinct().count()
    assert ids.count() == ids.distinct().count() == both.count() == wanted
    assert bad.where(F.size("reasons") == 0).count() == 0 < bad.count() < good.count()
    assert {r for row in bad.select("reasons").distinct().collect() for r in row.reasons} == {"date", "type", "customer", "branch"}
