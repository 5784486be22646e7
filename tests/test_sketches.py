"""Sketch estimates against exact brute-force answers computed with pandas."""

import numpy as np

from cardlake.plans import sketches


def test_distinct_cards_within_ten_percent(spark, sf01):
    est = {r[0]: r[1] for r in sketches.approx_distinct_cards_by_branch_job(spark, sf01).collect()}
    pdf = spark.read.parquet(f"{sf01}/card_txn_raw.parquet").select("BRANCH_CODE", "CREDIT_CARD_NO").toPandas()
    exact = pdf.groupby("BRANCH_CODE", dropna=False)["CREDIT_CARD_NO"].nunique()
    assert len(est) == len(exact)
    for code, n in exact.items():
        key = None if (code is None or (isinstance(code, float) and np.isnan(code))) else int(code)
        assert abs(est[key] - n) <= 0.1 * n


def test_monthly_distinct_customers_within_ten_percent(spark, sf01):
    est = {r[0]: r[1] for r in sketches.approx_monthly_distinct_customers_job(spark, sf01).collect()}
    pdf = spark.read.parquet(f"{sf01}/card_txn_raw.parquet").select("YEAR", "MONTH", "CUST_SSN").toPandas()
    pdf = pdf.dropna(subset=["YEAR", "MONTH"])
    pdf["ym"] = (pdf["YEAR"] * 100 + pdf["MONTH"]).astype(int)
    exact = pdf.groupby("ym")["CUST_SSN"].nunique()
    assert set(est) == set(exact.index)
    for ym, n in exact.items():
        assert abs(est[ym] - n) <= 0.1 * n


def test_quantiles_follow_rank_rule(spark, sf01):
    rows = sketches.transaction_value_quantiles_job(spark, sf01).collect()
    pdf = spark.read.parquet(f"{sf01}/card_txn_raw.parquet").select("TRANSACTION_TYPE", "TRANSACTION_VALUE").toPandas()
    pdf = pdf.dropna()
    for t, q, v in rows:
        vals = np.sort(pdf.loc[pdf.TRANSACTION_TYPE == t, "TRANSACTION_VALUE"].round(2).to_numpy())
        n = len(vals)
        below = np.searchsorted(vals, v, side="left")
        at_or_below = np.searchsorted(vals, v, side="right")
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (t, q, v)
    assert len(rows) == 3 * pdf.TRANSACTION_TYPE.nunique()


def test_top_cards_exact_counts(spark, sf01):
    rows = sketches.approx_top_cards_job(spark, sf01).collect()
    pdf = spark.read.parquet(f"{sf01}/card_txn_raw.parquet").select("CREDIT_CARD_NO").toPandas()
    counts = pdf.CREDIT_CARD_NO.value_counts()
    assert [r[0] for r in rows] == list(range(1, 21))
    for _, card, est in rows:
        assert est == counts[card]
    assert [r[2] for r in rows] == sorted([r[2] for r in rows], reverse=True)
