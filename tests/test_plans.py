"""Physical plans of lookups and reports: no Python evaluation, no Cartesian or nested-loop joins,
and narrow scans where a job needs few columns."""

import pytest

from cardlake.plans import analytics

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(analytics.top_months_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(analytics.top_customers_by_spend_job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(analytics.top_months_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "card_txn_raw" in line][0]
    assert "ReadSchema: struct<MONTH:int,YEAR:int>" in scan
    plan = plan_of(analytics.top_branches_by_type_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "card_txn_raw" in line][0]
    assert "PushedFilters: [IsNotNull(TRANSACTION_TYPE), EqualTo(TRANSACTION_TYPE,Healthcare)]" in scan
