"""Customer records as they stood at the time of a request.

Every accepted edit made before a request counts, and of each field the one
with the highest CHANGE_SEQ. The state of a customer is built day by day: the
edits of a day are summed up once, running totals over the days give the state
at each midnight, and only a request's own day is followed edit by edit. So the
work follows the edits plus the requests, not their product, and a customer
with very many edits is spread over as many tasks as days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.plans import cleaning, lookups
from cardlake.plans.accounts import PREVIEW_CUSTOMER_CHANGES_SQL, preview_changes
from cardlake.plans.lookups import ACCOUNT_DETAILS_SQL
from cardlake.plans.requests import requests_of
from cardlake.sources.tables import read_source

# What is known of a customer's edits so far: the last edit of each field, how many, and when the latest was made.
STATE = [*[f"new_{field}" for field in schemas.EDITABLE_FIELDS], "edits_applied", "edited_at"]


def _events(requests: DataFrame, edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Accepted edits and requests as rows of one table: SSN, time, day, the request's id and an edit's own state."""
    asked = requests.select("SSN").distinct()
    edits = edits.join(asked, "SSN", "left_semi")
    accepted = (preview_changes(edits, customers).where(F.col("status") == "accepted")
                .join(edits.select("CHANGE_SEQ", "SUBMITTED_AT"), "CHANGE_SEQ"))
    edit = F.struct("CHANGE_SEQ", "proposed_value")
    made = accepted.select(
        "SSN", F.col("SUBMITTED_AT").alias("at"), F.lit(None).cast("bigint").alias("REQUEST_ID"),
        *[F.when(F.col("FIELD") == field, edit).alias(f"new_{field}") for field in schemas.EDITABLE_FIELDS],
        F.lit(1).cast("bigint").alias("edits_applied"), F.col("SUBMITTED_AT").alias("edited_at"))
    asking = requests.select("SSN", F.col("REQUESTED_AT").alias("at"), "REQUEST_ID")
    return made.unionByName(asking, allowMissingColumns=True).withColumn("day", F.to_date("at"))


def _summed(column: str) -> Column:
    return F.sum(column) if column == "edits_applied" else F.max(column)


def _joined(column: str) -> Column:
    before, today = F.col(f"before_{column}"), F.col(column)
    if column == "edits_applied":
        return F.coalesce(before, F.lit(0)) + F.coalesce(today, F.lit(0))
    # The greater CHANGE_SEQ or time; NULL only if both are.
    return F.greatest(before, today)


def edits_before(requests: DataFrame, edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Per request, the state that all accepted edits up to its time leave: REQUEST_ID and the STATE columns."""
    events = _events(requests, edits, customers)
    days = events.groupBy("SSN", "day").agg(*[_summed(c).alias(c) for c in STATE])
    earlier = Window.partitionBy("SSN").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mornings = days.select("SSN", "day", *[_summed(c).over(earlier).alias(f"before_{c}") for c in STATE])
    # Rows of the same moment count as well: an edit made at the time of a request is seen.
    so_far = Window.partitionBy("SSN", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked_days = requests.select("SSN", F.to_date("REQUESTED_AT").alias("day")).distinct()
    during = (events.join(asked_days, ["SSN", "day"], "left_semi")
              .select("SSN", "day", "REQUEST_ID", *[_summed(c).over(so_far).alias(c) for c in STATE])
              .where(F.col("REQUEST_ID").isNotNull()))
    return during.join(mornings, ["SSN", "day"]).select("REQUEST_ID", *[_joined(c).alias(c) for c in STATE])


def account_lookups_with_edits(requests: DataFrame, customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Each SSN request's customer record, brought up to the time of the request.

    ``customers`` are cleaned cardholder rows. ``edits_applied`` counts the
    accepted edits up to then, superseded ones included, and LAST_UPDATED is the
    time of the latest one; without edits the record is as stored.
    """
    details = lookups.account_details(requests, customers)
    found = details.join(edits_before(lookups.ssn_requests(requests), edits, customers), "REQUEST_ID")
    columns = [F.coalesce(f"new_{c}.proposed_value", c).alias(c) if c in schemas.EDITABLE_FIELDS
               else F.coalesce("edited_at", c).alias(c) if c == "LAST_UPDATED" else F.col(c) for c in schemas.CUSTOMER_COLUMNS]
    return found.select("REQUEST_ID", *columns, "edits_applied")


def account_lookups_with_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_lookups_with_edits(requests_of(spark, source_dir), cleaning.cardholders(spark, source_dir),
                                      read_source(spark, source_dir, "profile_edits"))


def _sql() -> str:
    latest = ", ".join(f"arg_max(proposed_value, CHANGE_SEQ) FILTER (WHERE FIELD = '{f}') AS new_{f}" for f in schemas.EDITABLE_FIELDS)
    columns = ", ".join(f"coalesce(n.new_{c}, d.{c}) AS {c}" if c in schemas.EDITABLE_FIELDS
                        else "coalesce(n.edited_at, d.LAST_UPDATED) AS LAST_UPDATED" if c == "LAST_UPDATED" else f"d.{c}"
                        for c in schemas.CUSTOMER_COLUMNS)
    return f"""
WITH d AS ({ACCOUNT_DETAILS_SQL}),
e AS (SELECT p.*, s.SUBMITTED_AT FROM ({PREVIEW_CUSTOMER_CHANGES_SQL}) p JOIN profile_edits s ON s.CHANGE_SEQ = p.CHANGE_SEQ
      WHERE p.status = 'accepted'),
n AS (SELECT r.REQUEST_ID, {latest}, count(*) AS n, max(SUBMITTED_AT) AS edited_at
      FROM d JOIN report_requests r ON r.REQUEST_ID = d.REQUEST_ID JOIN e ON e.SSN = d.SSN AND e.SUBMITTED_AT <= r.REQUESTED_AT
      GROUP BY r.REQUEST_ID)
SELECT d.REQUEST_ID, {columns}, coalesce(n.n, 0) AS edits_applied
FROM d LEFT JOIN n ON n.REQUEST_ID = d.REQUEST_ID
"""


ACCOUNT_LOOKUPS_WITH_EDITS_SQL = _sql()
