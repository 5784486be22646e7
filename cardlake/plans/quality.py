"""Data-quality reports over the raw and cleaned tables.

They flag or list problem rows and never change the tables. Comparisons of
whole rows use min/max over a struct of all columns (NULLs equal), which Spark
combines map-side, so a key holding many rows is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake import schemas
from cardlake.operators.choose import first_per_key, latest_first
from cardlake.plans import cleaning
from cardlake.plans.cleaning import CLEAN_BRANCHES_SQL, CLEAN_CARDHOLDERS_SQL
from cardlake.sources.tables import read_source


def contact_flags(customers: DataFrame) -> DataFrame:
    """Per cleaned customer row: phone has ten digits, ZIP is five digits, email has a valid form."""
    return customers.select(
        "SSN", "CREDIT_CARD_NO",
        cf.ten_digit_phone("CUST_PHONE").alias("phone_ok"),
        cf.five_digit_zip("CUST_ZIP").alias("zip_ok"),
        cf.valid_email("CUST_EMAIL").alias("email_ok"),
    )


def branch_contact_flags(raw_branches: DataFrame) -> DataFrame:
    """Per branch row: cleaned ZIP valid, cleaned phone valid, raw ZIP shorter than five."""
    return raw_branches.select(
        "BRANCH_CODE",
        cf.five_digit_zip(cf.pad_zip("BRANCH_ZIP")).alias("zip_ok"),
        cf.ten_digit_phone(cf.format_phone("BRANCH_PHONE")).alias("phone_ok"),
        F.coalesce(F.length("BRANCH_ZIP") < 5, F.lit(False)).alias("zip_was_padded"),
    )


def _all_columns_struct(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids occurring in more than one raw row, and whether all copies are identical.

    Ids are counted first; whole rows are compared for the repeated ids only.
    """
    repeated = (raw.groupBy(F.col("TRANSACTION_ID").alias("repeated_id")).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    row = _all_columns_struct(raw)
    return (raw.join(repeated, F.col("TRANSACTION_ID").eqNullSafe(F.col("repeated_id")), "left_semi")
            .groupBy("TRANSACTION_ID")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .select("TRANSACTION_ID", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def unknown_values(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct values of a column that ``known``, a one-column table, lacks; NULL is not among them."""
    return (rows.select(column).where(F.col(column).isNotNull()).distinct()
            .join(known.toDF(column), column, "left_anti"))


def orphan_transactions(raw_tx: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Transaction rows whose SSN or branch code is NULL or unknown, with a flag for each.

    Unknown keys are found among the distinct ones; that short list, not the
    whole customer table, is joined to the transactions.
    """
    unknown_ssn = unknown_values(raw_tx, "CUST_SSN", raw_customers.select("SSN")).withColumn("_c", F.lit(True))
    unknown_branch = unknown_values(raw_tx, "BRANCH_CODE", raw_branches.select("BRANCH_CODE")).withColumn("_b", F.lit(True))
    flagged = (raw_tx.select("TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE")
               .join(unknown_ssn, "CUST_SSN", "left")
               .join(unknown_branch, "BRANCH_CODE", "left")
               .select("TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE",
                       (F.col("CUST_SSN").isNull() | F.col("_c").isNotNull()).alias("missing_customer"),
                       (F.col("BRANCH_CODE").isNull() | F.col("_b").isNotNull()).alias("missing_branch")))
    return flagged.where(F.col("missing_customer") | F.col("missing_branch"))


def invalid_transaction_dates(raw: DataFrame) -> DataFrame:
    """Transaction rows whose date misses a part ('missing') or names no calendar day ('not_a_date')."""
    real = cf.is_calendar_day("YEAR", "MONTH", "DAY")
    problem = (F.when(F.col("DAY").isNull() | F.col("MONTH").isNull() | F.col("YEAR").isNull(), F.lit("missing"))
               .when(~real, F.lit("not_a_date")))
    return (raw.select("TRANSACTION_ID", "DAY", "MONTH", "YEAR",
                       cf.derive_time_id("YEAR", "MONTH", "DAY").alias("TIMEID"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def known_type(label: str, known: list[str] = schemas.TRANSACTION_TYPES) -> Column:
    """The known type that a label means, ignoring case and white space around it; NULL without one."""
    # (?U): any Unicode white space, not only ASCII blanks
    trimmed = F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
    guess = F.lit(None).cast("string")
    for k in reversed(known):
        guess = F.when(trimmed == k.lower(), F.lit(k)).otherwise(guess)
    return guess


def transaction_type_label_issues(raw: DataFrame, known: list[str] = schemas.TRANSACTION_TYPES) -> DataFrame:
    """Labels that are NULL or not exactly a known type, with counts and the type they probably mean."""
    return (raw.where(F.col("TRANSACTION_TYPE").isNull() | ~F.col("TRANSACTION_TYPE").isin(*known))
            .groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("row_count"))
            .select("TRANSACTION_TYPE", "row_count", known_type("TRANSACTION_TYPE", known).alias("matches")))


def branch_contact_fixes(raw: DataFrame) -> DataFrame:
    """Per branch, the ZIP code and phone of its current record, raw and cleaned, and whether cleaning changed them.

    The current record has the latest LAST_UPDATED, then the smallest ZIP code
    and phone (NULL last throughout).
    """
    current = first_per_key(raw.select("BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE", "LAST_UPDATED"), ["BRANCH_CODE"],
                            latest_first("LAST_UPDATED"), ["BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE"])

    def changed(clean: str, raw_value: str) -> Column:
        return F.coalesce(F.col(clean) != F.col(raw_value), F.lit(False))

    return current.select(
        "BRANCH_CODE", F.col("BRANCH_ZIP").alias("raw_zip"), cf.pad_zip("BRANCH_ZIP").alias("clean_zip"),
        F.col("BRANCH_PHONE").alias("raw_phone"), cf.format_phone("BRANCH_PHONE").alias("clean_phone"),
    ).select("BRANCH_CODE", "raw_zip", "clean_zip", changed("clean_zip", "raw_zip").alias("zip_changed"),
             "raw_phone", "clean_phone", changed("clean_phone", "raw_phone").alias("phone_changed"))


def cardholder_duplicates(raw: DataFrame) -> DataFrame:
    """SSNs with several cardholder rows: second cards, exact copies and versions told apart."""
    row = _all_columns_struct(raw)
    return (raw.groupBy("SSN")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("CREDIT_CARD_NO").alias("card_count"),
                 F.count_distinct(row).alias("version_count"),
                 F.max("LAST_UPDATED").alias("latest_update"))
            .where(F.col("row_count") > 1)
            .select("SSN", "row_count", "card_count", "version_count",
                    (F.col("row_count") - F.col("version_count")).alias("exact_copies"), "latest_update"))


def cards_per_customer(raw: DataFrame) -> DataFrame:
    """Customers with two or more distinct non-NULL card numbers, listed ascending."""
    return (raw.where(F.col("CREDIT_CARD_NO").isNotNull())
            .groupBy("SSN").agg(F.array_sort(F.collect_set("CREDIT_CARD_NO")).alias("cards"))
            .select("SSN", F.size("cards").cast("bigint").alias("card_count"), "cards")
            .where(F.col("card_count") >= 2))


def branch_directory_by_zip(branches: DataFrame) -> DataFrame:
    """Cleaned ZIP codes with the distinct branch codes that share them."""
    return (branches.where(F.col("BRANCH_ZIP").isNotNull())
            .groupBy("BRANCH_ZIP").agg(F.array_sort(F.collect_set("BRANCH_CODE")).alias("codes"))
            .select("BRANCH_ZIP", F.size("codes").cast("bigint").alias("branch_count"), "codes"))


# -- jobs over a source folder --

def validate_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_flags(cleaning.cardholders(spark, source_dir))


def branch_contact_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_contact_flags(read_source(spark, source_dir, "branch_master"))


def branch_contact_fixes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_contact_fixes(read_source(spark, source_dir, "branch_master"))


def duplicate_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_transactions(read_source(spark, source_dir, "card_txn_raw"))


def orphan_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_transactions(read_source(spark, source_dir, "card_txn_raw"),
                               read_source(spark, source_dir, "cardholder_raw"),
                               read_source(spark, source_dir, "branch_master"))


def invalid_transaction_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_transaction_dates(read_source(spark, source_dir, "card_txn_raw"))


def transaction_type_label_issues_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_type_label_issues(read_source(spark, source_dir, "card_txn_raw"))


def cardholder_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cardholder_duplicates(read_source(spark, source_dir, "cardholder_raw"))


def cards_per_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cards_per_customer(read_source(spark, source_dir, "cardholder_raw"))


def branch_directory_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_directory_by_zip(cleaning.branches(spark, source_dir))


EMAIL_SQL_PATTERN = r"[\p{L}0-9_.\-]+@[\p{L}0-9_.\-]+\.[\p{L}0-9_]+"

VALIDATE_CONTACTS_SQL = f"""
SELECT SSN, CREDIT_CARD_NO,
       coalesce(length(regexp_replace(CUST_PHONE, '[^0-9]', '', 'g')) = 10, false) AS phone_ok,
       coalesce(regexp_full_match(CUST_ZIP, '[0-9]{{5}}'), false) AS zip_ok,
       coalesce(regexp_full_match(CUST_EMAIL, '{EMAIL_SQL_PATTERN}'), false) AS email_ok
FROM ({CLEAN_CARDHOLDERS_SQL})
"""

BRANCH_CONTACT_QUALITY_SQL = """
SELECT BRANCH_CODE,
       coalesce(regexp_full_match(lpad(BRANCH_ZIP, 5, '0'), '[0-9]{5}'), false) AS zip_ok,
       coalesce(length(regexp_replace('(' || substring(BRANCH_PHONE, 1, 3) || ')' || substring(BRANCH_PHONE, 4, 3)
                || '-' || substring(BRANCH_PHONE, 7, 4), '[^0-9]', '', 'g')) = 10, false) AS phone_ok,
       coalesce(length(BRANCH_ZIP) < 5, false) AS zip_was_padded
FROM branch_master
"""

BRANCH_CONTACT_FIXES_SQL = """
SELECT BRANCH_CODE, BRANCH_ZIP AS raw_zip, lpad(BRANCH_ZIP, 5, '0') AS clean_zip,
       coalesce(lpad(BRANCH_ZIP, 5, '0') <> BRANCH_ZIP, false) AS zip_changed, BRANCH_PHONE AS raw_phone,
       '(' || substring(BRANCH_PHONE, 1, 3) || ')' || substring(BRANCH_PHONE, 4, 3) || '-' || substring(BRANCH_PHONE, 7, 4) AS clean_phone,
       BRANCH_PHONE IS NOT NULL AS phone_changed
FROM branch_master
QUALIFY row_number() OVER (PARTITION BY BRANCH_CODE ORDER BY LAST_UPDATED DESC NULLS LAST, BRANCH_ZIP NULLS LAST, BRANCH_PHONE NULLS LAST) = 1
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT TRANSACTION_ID, count(*) AS copies,
       count(DISTINCT {'a': CREDIT_CARD_NO, 'b': DAY, 'c': MONTH, 'd': YEAR, 'e': CUST_SSN, 'f': BRANCH_CODE,
                       'g': TRANSACTION_TYPE, 'h': TRANSACTION_VALUE}) = 1 AS identical
FROM card_txn_raw GROUP BY TRANSACTION_ID HAVING count(*) > 1
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT TRANSACTION_ID, CUST_SSN, BRANCH_CODE,
       (CUST_SSN IS NULL OR CUST_SSN NOT IN (SELECT SSN FROM cardholder_raw)) AS missing_customer,
       (BRANCH_CODE IS NULL OR BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_master)) AS missing_branch
FROM card_txn_raw
WHERE CUST_SSN IS NULL OR CUST_SSN NOT IN (SELECT SSN FROM cardholder_raw)
   OR BRANCH_CODE IS NULL OR BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_master)
"""

INVALID_TRANSACTION_DATES_SQL = """
SELECT TRANSACTION_ID, DAY, MONTH, YEAR,
       CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') || lpad(CAST(DAY AS VARCHAR), 2, '0') AS TIMEID,
       CASE WHEN DAY IS NULL OR MONTH IS NULL OR YEAR IS NULL THEN 'missing' ELSE 'not_a_date' END AS problem
FROM card_txn_raw
WHERE DAY IS NULL OR MONTH IS NULL OR YEAR IS NULL
   OR NOT (YEAR BETWEEN 1 AND 9999 AND MONTH BETWEEN 1 AND 12 AND DAY >= 1
           AND DAY <= CASE WHEN MONTH BETWEEN 1 AND 12 AND YEAR BETWEEN 1 AND 9999
                           THEN day(last_day(make_date(YEAR, MONTH, 1))) ELSE 0 END)
"""

TRANSACTION_TYPE_LABEL_ISSUES_SQL = """
SELECT TRANSACTION_TYPE, count(*) AS row_count,
       CASE lower(regexp_replace(TRANSACTION_TYPE, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
            WHEN 'bills' THEN 'Bills' WHEN 'education' THEN 'Education' WHEN 'entertainment' THEN 'Entertainment'
            WHEN 'gas' THEN 'Gas' WHEN 'grocery' THEN 'Grocery' WHEN 'healthcare' THEN 'Healthcare'
            WHEN 'test' THEN 'Test' END AS matches
FROM card_txn_raw
WHERE TRANSACTION_TYPE IS NULL
   OR TRANSACTION_TYPE NOT IN ('Bills', 'Education', 'Entertainment', 'Gas', 'Grocery', 'Healthcare', 'Test')
GROUP BY TRANSACTION_TYPE
"""

CARDHOLDER_DUPLICATES_SQL = """
SELECT SSN, count(*) AS row_count, count(DISTINCT CREDIT_CARD_NO) AS card_count,
       count(DISTINCT {'a': FIRST_NAME, 'b': MIDDLE_NAME, 'c': LAST_NAME, 'd': CREDIT_CARD_NO, 'e': APT_NO,
                       'f': STREET_NAME, 'g': CUST_CITY, 'h': CUST_STATE, 'i': CUST_COUNTRY, 'j': CUST_ZIP,
                       'k': CUST_PHONE, 'l': CUST_EMAIL, 'm': LAST_UPDATED}) AS version_count,
       count(*) - count(DISTINCT {'a': FIRST_NAME, 'b': MIDDLE_NAME, 'c': LAST_NAME, 'd': CREDIT_CARD_NO,
                       'e': APT_NO, 'f': STREET_NAME, 'g': CUST_CITY, 'h': CUST_STATE, 'i': CUST_COUNTRY,
                       'j': CUST_ZIP, 'k': CUST_PHONE, 'l': CUST_EMAIL, 'm': LAST_UPDATED}) AS exact_copies,
       max(LAST_UPDATED) AS latest_update
FROM cardholder_raw GROUP BY SSN HAVING count(*) > 1
"""

CARDS_PER_CUSTOMER_SQL = """
SELECT SSN, count(DISTINCT CREDIT_CARD_NO) AS card_count, list_sort(list(DISTINCT CREDIT_CARD_NO)) AS cards
FROM cardholder_raw WHERE CREDIT_CARD_NO IS NOT NULL
GROUP BY SSN HAVING count(DISTINCT CREDIT_CARD_NO) >= 2
"""

BRANCH_DIRECTORY_BY_ZIP_SQL = f"""
SELECT BRANCH_ZIP, count(DISTINCT BRANCH_CODE) AS branch_count, list_sort(list(DISTINCT BRANCH_CODE)) AS codes
FROM ({CLEAN_BRANCHES_SQL}) WHERE BRANCH_ZIP IS NOT NULL GROUP BY BRANCH_ZIP
"""
