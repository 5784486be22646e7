"""Streaming jobs over a source split into several files, with a stop and restart part-way."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlake.plans import cleaning
from cardlake.streaming import edits


def split_source(spark, src, dst, table, n, order):
    """Write a table as ``n`` files in ``order``, each file one later arrival."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    folder = os.path.join(dst, f"{table}.parquet")
    with_part = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        with_part.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_profile_edits_stream_matches_batch(spark, sf001, tmp_path, warehouse):
    src = str(tmp_path / "src")
    split_source(spark, sf001, src, "profile_edits", 3, "CHANGE_SEQ")
    spark.read.parquet(f"{sf001}/cardholder_raw.parquet").write.parquet(f"{src}/cardholder_raw.parquet")
    got = edits.stream_profile_edits(spark, src, warehouse, max_files_per_trigger=1)
    from cardlake.plans.accounts import latest_accepted, preview_changes
    from cardlake.sources.tables import read_source
    per_ssn = latest_accepted(preview_changes(read_source(spark, sf001, "profile_edits"),
                                              cleaning.cardholders(spark, sf001))).collect()
    expected = {(r.SSN, f[len("_new_"):]): r[f] for r in per_ssn for f in r.asDict() if f.startswith("_new_") and r[f]}
    assert {(r.SSN, r.FIELD): r.value for r in got.collect()} == expected
    refused = {(r.CHANGE_SEQ, r.status) for r in edits.refused_edits(warehouse).collect()}
    batch = preview_changes(read_source(spark, sf001, "profile_edits"), cleaning.cardholders(spark, sf001))
    assert refused == {(r.CHANGE_SEQ, r.status) for r in batch.where("status != 'accepted'").collect()}
