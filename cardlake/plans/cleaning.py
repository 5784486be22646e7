"""Cleansing of the raw branch, cardholder and transaction records.

Each step is a whole-table projection of built-in expressions: row counts are
kept and no row is filtered or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake import schemas
from cardlake.functions.text import DEFAULT_AREA_CODE
from cardlake.sources.tables import read_source


def clean_branches(raw: DataFrame) -> DataFrame:
    """Pad ZIP codes to five characters and lay out phones; every other column is kept as is."""
    return raw.withColumns({
        "BRANCH_ZIP": cf.pad_zip("BRANCH_ZIP"),
        "BRANCH_PHONE": cf.format_phone("BRANCH_PHONE"),
    }).select(*schemas.BRANCH_COLUMNS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Build the 'yyyyMMdd' TIMEID and YEAR_MONTH keys and store money as DECIMAL(18,2)."""
    return raw.select(
        "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
        cf.money("TRANSACTION_VALUE").alias("TRANSACTION_VALUE"),
        "TRANSACTION_ID",
        cf.derive_time_id("YEAR", "MONTH", "DAY").alias("TIMEID"),
        cf.year_month("YEAR", "MONTH").alias("YEAR_MONTH"),
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """First and last names title-cased per space-separated word, middle names lower-cased."""
    return df.withColumns({
        "FIRST_NAME": cf.title_case_words("FIRST_NAME"),
        "MIDDLE_NAME": cf.lower_words("MIDDLE_NAME"),
        "LAST_NAME": cf.title_case_words("LAST_NAME"),
    })


def clean_customers(raw: DataFrame, area_code: str = DEFAULT_AREA_CODE) -> DataFrame:
    """Re-case names, compose the street address, lay out phones and split city words."""
    return normalize_names(raw).select(
        "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME",
        "CREDIT_CARD_NO",
        cf.split_city_words("CUST_CITY").alias("CUST_CITY"),
        "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
        cf.format_phone(cf.add_area_code("CUST_PHONE", area_code)).alias("CUST_PHONE"),
        "CUST_EMAIL", "LAST_UPDATED",
        cf.compose_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
    )


def branches(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Cleaned branches of a source folder."""
    return clean_branches(read_source(spark, source_dir, "branch_master", source_format=source_format))


def transactions(spark: SparkSession, source_dir: str, source_format: str = "parquet",
                 months: tuple[int, int] | None = None) -> DataFrame:
    """Cleaned transactions of a source folder.

    With ``months``, a first and a last YEAR_MONTH, the scan skips what can't lie between them.
    """
    raw = read_source(spark, source_dir, "card_txn_raw", source_format=source_format)
    return clean_transactions(raw if months is None else raw.where(may_lie_in(*months)))


def may_lie_in(first: int, last: int) -> Column:
    """Whether a raw row may belong to the months between two YEAR_MONTH keys.

    These are plain comparisons of YEAR and MONTH, so the scan itself applies
    them. Rows with numbers that are no year or month always pass, as their keys
    run into other months.
    """
    year, month = F.col("YEAR"), F.col("MONTH")
    inside = year.between(first // 100, last // 100)
    if first // 100 == last // 100:
        inside = inside & month.between(first % 100, last % 100)
    return inside | (month < 0) | (month > 99) | (year < 1000) | (year > 9999)


def cardholders(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Cleaned cardholder rows of a source folder, copies kept."""
    return clean_customers(read_source(spark, source_dir, "cardholder_raw", source_format=source_format))


# Expected-result SQL (DuckDB) for the cleaned tables, used by the tests; other queries build on these.
CLEAN_BRANCHES_SQL = """
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
       lpad(BRANCH_ZIP, 5, '0') AS BRANCH_ZIP,
       '(' || substring(BRANCH_PHONE, 1, 3) || ')' || substring(BRANCH_PHONE, 4, 3) || '-'
           || substring(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
       LAST_UPDATED
FROM branch_master
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE,
       CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS TRANSACTION_VALUE, TRANSACTION_ID,
       CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') || lpad(CAST(DAY AS VARCHAR), 2, '0') AS TIMEID,
       CAST(YEAR * 100 + MONTH AS INTEGER) AS YEAR_MONTH
FROM card_txn_raw
"""


def _title_case_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({c}, ' '), "
        f"lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END"
    )


CLEAN_CARDHOLDERS_SQL = f"""
SELECT SSN,
       {_title_case_sql('FIRST_NAME')} AS FIRST_NAME,
       lower(MIDDLE_NAME) AS MIDDLE_NAME,
       {_title_case_sql('LAST_NAME')} AS LAST_NAME,
       CREDIT_CARD_NO,
       regexp_replace(CUST_CITY, '([a-z])([A-Z])', '\\1 \\2', 'g') AS CUST_CITY,
       CUST_STATE, CUST_COUNTRY, CUST_ZIP,
       '(' || substring(p, 1, 3) || ')' || substring(p, 4, 3) || '-' || substring(p, 7, 4) AS CUST_PHONE,
       CUST_EMAIL, LAST_UPDATED,
       concat_ws(' ', APT_NO, STREET_NAME) AS FULL_STREET_ADDRESS
FROM (SELECT *, CASE WHEN length(CUST_PHONE) = 7 THEN '614' || CUST_PHONE ELSE CUST_PHONE END AS p
      FROM cardholder_raw)
"""
