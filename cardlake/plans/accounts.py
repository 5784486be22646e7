"""Customer profile edits: preview, apply, and keyed merges of cardholder batches.

Edits arrive as a table (CHANGE_SEQ, SSN, FIELD, NEW_VALUE, SUBMITTED_AT). An
edit is refused for an unknown customer, a field that is not editable, or a
value of the wrong form. Applying keeps, per customer and field, the accepted
edit with the highest CHANGE_SEQ; customers are edited as whole tables with a
join, never one at a time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake import schemas
from cardlake.operators.choose import first_per_key, latest_first
from cardlake.plans import cleaning
from cardlake.plans.customers import current_customers
from cardlake.plans.loading import CUSTOMER_TABLE, TABLE_SCHEMAS
from cardlake.sources.store import TableStore
from cardlake.sources.tables import read_source

DEFAULT_AS_OF = datetime.datetime(2024, 2, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def _field_value(field: Column, row_prefix: str = "") -> Column:
    """The current value of the named editable field of a customer row."""
    out = F.lit(None).cast("string")
    for name in reversed(schemas.EDITABLE_FIELDS):
        out = F.when(field == F.lit(name), F.col(f"{row_prefix}{name}")).otherwise(out)
    return out


def _value_ok(field: Column, value: Column) -> Column:
    return (F.when(value.isNull(), F.lit(False))
            .when(field == "CUST_PHONE", cf.ten_digit_phone(value))
            .when(field == "CUST_ZIP", cf.five_digit_zip(value))
            .when(field == "CUST_EMAIL", cf.valid_email(value))
            .otherwise(F.lit(True)))


def _proposed(field: Column, value: Column) -> Column:
    return (F.when(field == "CUST_PHONE", cf.normalize_phone(value))
            .when(field == "CUST_CITY", cf.split_city_words(value))
            .otherwise(value))


def preview_changes(edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Every edit with the current value, the value that would be stored and its status.

    ``customers`` are cleaned cardholder rows; the current value comes from the
    customer's current row. Status is tested in the order unknown_customer,
    not_editable, invalid_value, accepted.
    """
    wanted = edits.select("SSN").distinct()
    current = current_customers(customers.join(wanted, "SSN", "left_semi"))
    current = current.select("SSN", F.lit(True).alias("_known"),
                             *[F.col(c).alias(f"_cur_{c}") for c in schemas.EDITABLE_FIELDS])
    joined = edits.join(current, "SSN", "left")
    field, value = F.col("FIELD"), F.col("NEW_VALUE")
    editable = field.isin(*schemas.EDITABLE_FIELDS)
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
              .when(~editable, F.lit("not_editable"))
              .when(~_value_ok(field, value), F.lit("invalid_value"))
              .otherwise(F.lit("accepted")))
    return joined.select(
        "CHANGE_SEQ", "SSN", "FIELD", "NEW_VALUE",
        F.when(F.col("_known") & editable, _field_value(field, "_cur_")).alias("current_value"),
        F.when(status == "accepted", _proposed(field, value)).alias("proposed_value"),
        status.alias("status"),
    )


def latest_accepted(preview: DataFrame) -> DataFrame:
    """Per SSN, one column per editable field: the proposed value of its latest accepted edit.

    One grouped pass with ``max_by`` per field, combined map-side, so a
    customer with very many edits costs no more than any other.
    """
    accepted = preview.where(F.col("status") == "accepted")
    aggs = [F.max_by(F.col("proposed_value"), F.when(F.col("FIELD") == f, F.col("CHANGE_SEQ"))).alias(f"_new_{f}")
            for f in schemas.EDITABLE_FIELDS]
    return accepted.groupBy("SSN").agg(*aggs)


def apply_changes(customers: DataFrame, edits: DataFrame, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every cleaned customer row with its accepted edits applied and edited customers stamped."""
    changes = latest_accepted(preview_changes(edits, customers)).withColumn("_edited", F.lit(True))
    joined = customers.join(changes, "SSN", "left")
    cols = []
    for c in schemas.CUSTOMER_COLUMNS:
        if c in schemas.EDITABLE_FIELDS:
            cols.append(F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "LAST_UPDATED":
            cols.append(F.when(F.col("_edited"), F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def merge_cardholders(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge cleaned cardholder rows into a target keyed by (SSN, CREDIT_CARD_NO).

    The row with the latest LAST_UPDATED wins, remaining ties going to the row
    smallest in column order; rows without a card are left out. The choice is a
    total order, so merging is idempotent and the order of batches does not
    matter. Only keys present in the batch are chosen again: the other target
    rows pass through an anti-join on the batch's keys, which Spark runs
    without shuffling the target when those keys are few enough to broadcast.
    """
    keys = ["SSN", "CREDIT_CARD_NO"]
    batch = batch.where(F.col("CREDIT_CARD_NO").isNotNull()).select(*schemas.CUSTOMER_COLUMNS)
    target = target.where(F.col("CREDIT_CARD_NO").isNotNull()).select(*schemas.CUSTOMER_COLUMNS)
    batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    same_key = (target["SSN"].eqNullSafe(batch_keys["_b_SSN"])
                & (target["CREDIT_CARD_NO"] == batch_keys["_b_CREDIT_CARD_NO"]))
    untouched = target.join(batch_keys, same_key, "left_anti")
    touched = target.join(batch_keys, same_key, "left_semi").unionByName(batch)
    chosen = first_per_key(touched, keys, latest_first("LAST_UPDATED"), schemas.CUSTOMER_COLUMNS)
    return untouched.unionByName(chosen)


# -- jobs over a source folder --

def preview_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_changes(read_source(spark, source_dir, "profile_edits"), cleaning.cardholders(spark, source_dir))


def apply_customer_changes(spark: SparkSession, source_dir: str, as_of: datetime.datetime = DEFAULT_AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """Apply the edits to the cleaned customers and write the result as the customer table's new snapshot.

    Lookups over the loaded tables see the edits from then on. Earlier snapshots
    stay readable in the store; the new one is returned.
    """
    store = store or TableStore.for_source(spark, source_dir)
    edited = apply_changes(cleaning.cardholders(spark, source_dir),
                           read_source(spark, source_dir, "profile_edits"), as_of)
    path = store.replace(CUSTOMER_TABLE, edited)
    return store.read_path(path, TABLE_SCHEMAS[CUSTOMER_TABLE])


CARDHOLDER_TARGET = "cardholder_current"


def upsert_cardholders(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the cleaned cardholder records, as one batch, into the current cardholder table."""
    store = store or TableStore.for_source(spark, source_dir)
    schema = TABLE_SCHEMAS[CUSTOMER_TABLE]
    target = store.read(CARDHOLDER_TARGET, schema)
    if target is None:
        target = spark.createDataFrame([], schema)
    merged = merge_cardholders(target, cleaning.cardholders(spark, source_dir))
    path = store.replace(CARDHOLDER_TARGET, merged)
    return store.read_path(path, schema)


_EDITABLE_SQL = ", ".join(f"'{f}'" for f in schemas.EDITABLE_FIELDS)
_CURRENT_VALUE_SQL = "CASE e.FIELD " + " ".join(f"WHEN '{f}' THEN c.{f}" for f in schemas.EDITABLE_FIELDS) + " END"
_DIGITS_SQL = "regexp_replace(NEW_VALUE, '[^0-9]', '', 'g')"


def _preview_sql() -> str:
    from cardlake.plans.customers import CURRENT_CUSTOMERS_SQL
    from cardlake.plans.quality import EMAIL_SQL_PATTERN
    return f"""
SELECT CHANGE_SEQ, SSN, FIELD, NEW_VALUE, current_value,
       CASE WHEN status = 'accepted' THEN
            CASE FIELD WHEN 'CUST_PHONE' THEN '(' || substring({_DIGITS_SQL}, 1, 3) || ')'
                            || substring({_DIGITS_SQL}, 4, 3) || '-' || substring({_DIGITS_SQL}, 7, 4)
                       WHEN 'CUST_CITY' THEN regexp_replace(NEW_VALUE, '([a-z])([A-Z])', '\\1 \\2', 'g')
                       ELSE NEW_VALUE END END AS proposed_value,
       status
FROM (
  SELECT e.CHANGE_SEQ, e.SSN, e.FIELD, e.NEW_VALUE,
         CASE WHEN c.SSN IS NOT NULL AND e.FIELD IN ({_EDITABLE_SQL}) THEN {_CURRENT_VALUE_SQL} END AS current_value,
         CASE WHEN c.SSN IS NULL THEN 'unknown_customer'
              WHEN e.FIELD NOT IN ({_EDITABLE_SQL}) THEN 'not_editable'
              WHEN e.NEW_VALUE IS NULL THEN 'invalid_value'
              WHEN e.FIELD = 'CUST_PHONE' AND length(regexp_replace(e.NEW_VALUE, '[^0-9]', '', 'g')) <> 10
                   THEN 'invalid_value'
              WHEN e.FIELD = 'CUST_ZIP' AND NOT regexp_full_match(e.NEW_VALUE, '[0-9]{{5}}') THEN 'invalid_value'
              WHEN e.FIELD = 'CUST_EMAIL' AND NOT regexp_full_match(e.NEW_VALUE, '{EMAIL_SQL_PATTERN}')
                   THEN 'invalid_value'
              ELSE 'accepted' END AS status
  FROM profile_edits e LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON e.SSN = c.SSN
)
"""


PREVIEW_CUSTOMER_CHANGES_SQL = _preview_sql()


def _apply_sql() -> str:
    from cardlake.plans.cleaning import CLEAN_CARDHOLDERS_SQL
    latest = ", ".join(
        f"arg_max(proposed_value, CHANGE_SEQ) FILTER (WHERE FIELD = '{f}') AS new_{f}" for f in schemas.EDITABLE_FIELDS)
    cols = []
    for c in schemas.CUSTOMER_COLUMNS:
        if c in schemas.EDITABLE_FIELDS:
            cols.append(f"coalesce(n.new_{c}, t.{c}) AS {c}")
        elif c == "LAST_UPDATED":
            cols.append("CASE WHEN n.SSN IS NOT NULL THEN TIMESTAMPTZ '2024-02-01 00:00:00+00' "
                        "ELSE t.LAST_UPDATED END AS LAST_UPDATED")
        else:
            cols.append(f"t.{c}")
    return f"""
SELECT {", ".join(cols)}
FROM ({CLEAN_CARDHOLDERS_SQL}) t
LEFT JOIN (SELECT SSN, {latest} FROM ({PREVIEW_CUSTOMER_CHANGES_SQL}) WHERE status = 'accepted' GROUP BY SSN) n
       ON t.SSN = n.SSN
"""


APPLY_CUSTOMER_CHANGES_SQL = _apply_sql()


def _upsert_sql() -> str:
    from cardlake.plans.cleaning import CLEAN_CARDHOLDERS_SQL
    order = ", ".join(["LAST_UPDATED DESC NULLS LAST"] + [f"{c} NULLS LAST" for c in schemas.CUSTOMER_COLUMNS])
    return f"""
SELECT * FROM ({CLEAN_CARDHOLDERS_SQL}) WHERE CREDIT_CARD_NO IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY SSN, CREDIT_CARD_NO ORDER BY {order}) = 1
"""


UPSERT_CARDHOLDERS_SQL = _upsert_sql()
