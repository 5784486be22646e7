"""Sources and sinks: JSON array files, JDBC round trip, HTTP fetches, the table store and reloads.

The records and page bodies below are made up for the tests.
"""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.plans import transaction_loads
from cardlake.sources.json_files import MalformedJsonFiles, read_json_array
from cardlake.sources.page_source import WebPages, read_pages

SCHEMA = "ID INT, NAME STRING, AT TIMESTAMP"


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_json_array_types_and_offsets(spark, tmp_path):
    folder = tmp_path / "ok"
    folder.mkdir()
    write(folder / "a.json", '[\n{"ID": 1, "NAME": 501, "AT": "2018-04-18T16:51:47.000-04:00"},\n'
                             '{"ID": 2, "NAME": "  Zoë ", "AT": null}\n]')
    write(folder / "b.json", '[{"ID": 3, "NAME": null, "AT": "2018-04-18T20:51:47.123456Z"}]')
    rows = sorted(read_json_array(spark, str(folder), SCHEMA).collect())
    assert rows[0].NAME == "501" and rows[0].AT == datetime.datetime(2018, 4, 18, 20, 51, 47)
    assert rows[1].NAME == "  Zoë " and rows[1].AT is None
    assert rows[2].AT == datetime.datetime(2018, 4, 18, 20, 51, 47, 123456)


@pytest.mark.parametrize("text", [
    '[{"ID": 1, "NAME": "a"}, {"ID": 2',           # cut off mid-document
    '[{"ID": "7", "NAME": "a"}]',                   # quoted number in an integer column
    '{"ID": 1, "NAME": "a"}\n{"ID": 2, "NAME": "b"}',  # JSON Lines, not one array
])
def test_json_array_fails_instead_of_losing_rows(spark, tmp_path, text):
    folder = tmp_path / "bad"
    folder.mkdir()
    write(folder / "x.json", text)
    with pytest.raises(Exception) as err:
        read_json_array(spark, str(folder), SCHEMA).collect()
    assert isinstance(err.value, MalformedJsonFiles) or "FAILFAST" in str(err.value) or "Malformed" in str(err.value)


def fake_fetcher(url):
    # made-up responses standing in for a feed server
    return {"u1": (200, "[]"), "u2": (503, None)}.get(url, (404, None))


def test_store_ignores_unfinished_writes(spark, warehouse):
    first = warehouse.replace("t", spark.range(3))
    # an unfinished write: files but no commit marker
    unfinished = f"{warehouse.table_dir('t')}/version=99999999999999999999-deadbeef"
    spark.range(100).write.parquet(unfinished)
    warehouse.write_text(unfinished + "/ignored.txt", "x")
    import os
    os.remove(unfinished.replace("file:", "") + "/_SUCCESS")
    assert warehouse.latest("t") == first and warehouse.read("t").count() == 3
    second = warehouse.replace("t", spark.range(5))
    assert warehouse.read("t").count() == 5 and first in warehouse.versions("t") and second in warehouse.versions("t")
    warehouse.register_view("t", "current_t")
    assert spark.sql("SELECT count(*) FROM current_t").first()[0] == 5


def test_resumable_load_stops_then_resumes(spark, sf001, tmp_path, warehouse):
    src = tmp_path / "parts"
    raw = spark.read.parquet(f"{sf001}/card_txn_raw.parquet")
    raw.repartition(4).write.parquet(str(src))
    files = transaction_loads.source_files(spark, str(src))
    assert len(files) == 4
    assert transaction_loads.resumable_load(spark, files, warehouse, chunk_bytes=1, max_chunks=2) is None
    assert transaction_loads.read_published(warehouse) is None
    done = transaction_loads.resumable_load(spark, files, warehouse, chunk_bytes=1)
    from cardlake.plans.cleaning import clean_transactions
    expected = sorted(map(tuple, clean_transactions(raw).collect()), key=repr)
    assert sorted(map(tuple, done.collect()), key=repr) == expected
    again = transaction_loads.resumable_load(spark, files, warehouse, chunk_bytes=1)
    assert again.count() == len(expected)


def test_merge_batches_replay_and_order(spark, sf001, tmp_path):
    from cardlake.plans.cleaning import clean_transactions
    from cardlake.sources.store import TableStore
    tx = clean_transactions(spark.read.schema(schemas.RAW_TRANSACTION).parquet(f"{sf001}/card_txn_raw.parquet"))
    a, b = tx.where("TRANSACTION_ID % 2 = 0"), tx.where("TRANSACTION_ID % 2 = 1 OR TRANSACTION_ID % 3 = 0")
    s1, s2 = TableStore(spark, str(tmp_path / "one")), TableStore(spark, str(tmp_path / "two"))
    transaction_loads.merge_batch(s1, a, "a")
    transaction_loads.merge_batch(s1, b, "b")
    one = transaction_loads.merge_batch(s1, a, "a-replayed")
    transaction_loads.merge_batch(s2, b, "b")
    two = transaction_loads.merge_batch(s2, a, "a")
    norm = sorted(map(tuple, one.collect()), key=repr)
    assert norm == sorted(map(tuple, two.collect()), key=repr)
    assert len(norm) == tx.select("TRANSACTION_ID").distinct().count()


def write_json_arrays(df, path, files=3):
    """Write ``df`` as multi-line JSON array files, the export format of the card sources."""
    from cardlake.sources.json_files import to_json_objects
    objects = to_json_objects(df).withColumn("file", F.pmod(F.xxhash64("json"), F.lit(files)))
    arrays = objects.groupBy("file").agg(
        F.concat(F.lit("[\n"), F.array_join(F.collect_list("json"), ",\n"), F.lit("\n]")).alias("value"))
    arrays.write.partitionBy("file").text(path)


def test_json_exports_load_and_reconcile(spark, sf001, tmp_path, warehouse):
    from cardlake.plans import loading
    src = tmp_path / "json"
    for table in ["branch_master", "cardholder_raw", "card_txn_raw"]:
        write_json_arrays(spark.read.parquet(f"{sf001}/{table}.parquet"), str(src / table))
    got = {r.table_name: (r.expected, r.found, r.ok)
           for r in loading.card_data_load(spark, str(src), warehouse, source_format="json").collect()}
    counts = {t: spark.read.parquet(f"{sf001}/{s}.parquet").count() for t, s in loading.SOURCES.items()}
    assert got == {t: (n, n, True) for t, n in counts.items()}
    # a load that lost a row is reported, not raised
    short = warehouse.read(loading.BRANCH_TABLE).limit(counts["branch"] - 1)
    warehouse.replace(loading.BRANCH_TABLE, short)
    again = {r.table_name: r.ok for r in
             loading.reconcile_load_counts(spark, str(src), warehouse, source_format="json").collect()}
    assert again == {"branch": False, "card_transaction": True, "card_customer": True}


def test_catalog_table_replace(spark, sf001, tmp_path):
    from cardlake.plans import cleaning
    from cardlake.sources.catalog import replace_table
    tx = cleaning.transactions(spark, sf001)
    first = replace_table(tx, "cardlake_test", "card_transaction", ["YEAR_MONTH"], str(tmp_path / "t"))
    assert first.count() == tx.count()
    again = replace_table(tx.where("YEAR_MONTH IS NOT NULL"), "cardlake_test", "card_transaction",
                          ["YEAR_MONTH"], str(tmp_path / "t"))
    assert again.count() == tx.where("YEAR_MONTH IS NOT NULL").count()
    plan = spark.table("cardlake_test.card_transaction").where("YEAR_MONTH = 201807")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YEAR_MONTH" in plan


class FlakyFeed:
    """A made-up feed server: u1 is busy twice before answering, u2 is always missing."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url):
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        if url == "u1":
            return (503, None) if n < 2 else (200, "[]")
        return 404, None


def test_pages_as_a_data_source(spark, tmp_path):
    for page in (1, 2, 4):
        write(tmp_path / f"page-{page}.json", f'[{{"page": {page}}}]')
    pages = read_pages(spark, (tmp_path / "page-").as_uri() + "{page}.json", last_page=4)
    assert pages.rdd.getNumPartitions() == 4
    got = {r.PAGE_URL[-6]: (r.HTTP_STATUS, r.BODY) for r in pages.collect()}
    assert got == {"1": (200, '[{"page": 1}]'), "2": (200, '[{"page": 2}]'), "3": (0, None), "4": (200, '[{"page": 4}]')}
    assert all(r.FETCHED_AT is not None for r in pages.collect())
    url = (tmp_path / "page-2.json").as_uri()
    named = spark.read.format(WebPages.name())
    assert [r.BODY for r in named.option("urls", json.dumps([url, url])).load().collect()] == ['[{"page": 2}]'] * 2
    assert spark.read.format(WebPages.name()).option("urls", "[]").load().count() == 0
    with pytest.raises(Exception, match="name the pages"):
        spark.read.format(WebPages.name()).load().collect()
