"""Reading the raw source tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import schemas

DECLARED = {
    "branch_master": schemas.RAW_BRANCH,
    "cardholder_raw": schemas.RAW_CARDHOLDER,
    "card_txn_raw": schemas.RAW_TRANSACTION,
    "loan_feed_pages": schemas.LOAN_FEED_PAGE,
    "profile_edits": schemas.PROFILE_EDIT,
    "report_requests": schemas.REPORT_REQUEST,
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, typed: bool = True,
                source_format: str = "parquet") -> DataFrame:
    """Read one raw table; ``typed`` applies its declared schema instead of the file's own.

    ``source_format`` 'json' reads ``<source_dir>/<name>/`` as multi-line JSON
    array files with the declared schema, failing on malformed files.
    """
    if source_format == "json":
        from cardlake.sources.json_files import read_json_array
        return read_json_array(spark, f"{source_dir.rstrip('/')}/{name}", DECLARED[name])
    reader = spark.read
    if typed and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(source_path(source_dir, name))
