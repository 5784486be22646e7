"""Profile edits, cardholder merges and current-row choice on small hand-built rows.

Names, SSNs and contact values below are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from cardlake.plans import accounts, cleaning

T = datetime.datetime
RAW = ("SSN bigint, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
       "APT_NO string, STREET_NAME string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, "
       "CUST_ZIP string, CUST_PHONE string, CUST_EMAIL string, LAST_UPDATED timestamp")
EDITS = "CHANGE_SEQ bigint, SSN bigint, FIELD string, NEW_VALUE string, SUBMITTED_AT timestamp"


def holders(spark):
    return cleaning.clean_customers(spark.createDataFrame([
        (1, "ana", "x", "lee", "4000000000000001", "1", "Elm", "Salem", "OR", "US", "97301", "5550001",
         "a@x.io", T(2020, 1, 1)),
        (1, "ana", "x", "lee", "4000000000000002", "1", "Elm", "Salem", "OR", "US", "97301", "5550001",
         "a@x.io", T(2020, 1, 1)),
        (1, "ana", "x", "lee", "4000000000000001", "1", "Oak", "Salem", "OR", "US", "97301", "5550001",
         "a@x.io", T(2021, 1, 1)),
        (2, "bo", None, "kim", "4000000000000003", None, "Pine", "NewHaven", "CT", "US", "06510", None,
         None, T(2020, 1, 1)),
        (2, "bo", None, "kim", "4000000000000003", None, "Pine", "NewHaven", "CT", "US", "06510", None,
         None, T(2020, 1, 1)),
        (3, "cy", "q", "ray", None, None, None, None, None, None, None, None, None, None),
    ], RAW))


def edits(spark):
    return spark.createDataFrame([
        (1, 1, "CUST_PHONE", "202.555.0143", T(2024, 1, 1)),
        (2, 1, "CUST_PHONE", "+1 202 555 0143", T(2024, 1, 2)),
        (3, 1, "CUST_CITY", "PortTown", T(2024, 1, 3)),
        (4, 9, "CUST_CITY", "Nowhere", T(2024, 1, 4)),
        (5, 2, "SSN", "123", T(2024, 1, 5)),
        (6, 2, " CUST_CITY", "X", T(2024, 1, 6)),
        (7, 2, "CUST_EMAIL", "b+tag@x.io", T(2024, 1, 7)),
        (8, 2, "CUST_ZIP", "06511", T(2023, 1, 1)),
        (9, 2, "CUST_ZIP", "06512", T(2022, 1, 1)),
        (10, 2, "FIRST_NAME", "BOB", T(2024, 1, 8)),
        (11, 2, "LAST_NAME", None, T(2024, 1, 9)),
    ], EDITS)


def test_preview_statuses(spark):
    got = {r.CHANGE_SEQ: (r.status, r.current_value, r.proposed_value)
           for r in accounts.preview_changes(edits(spark), holders(spark)).collect()}
    assert got[1] == ("accepted", "(614)555-0001", "(202)555-0143")
    assert got[2][0] == "invalid_value"
    assert got[3] == ("accepted", "Salem", "Port Town")
    assert got[4] == ("unknown_customer", None, None)
    assert got[5] == ("not_editable", None, None) and got[6][0] == "not_editable"
    assert got[7][0] == "invalid_value" and got[11][0] == "invalid_value"
    assert got[10] == ("accepted", "Bo", "BOB")


def test_apply_latest_accepted_wins(spark):
    as_of = datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)
    out = accounts.apply_changes(holders(spark), edits(spark), as_of)
    rows = out.collect()
    assert len(rows) == 6
    one = [r for r in rows if r.SSN == 1]
    assert {r.CUST_PHONE for r in one} == {"(202)555-0143"} and {r.CUST_CITY for r in one} == {"Port Town"}
    two = [r for r in rows if r.SSN == 2]
    # the higher CHANGE_SEQ wins even though it was submitted earlier
    assert {r.CUST_ZIP for r in two} == {"06512"} and {r.FIRST_NAME for r in two} == {"BOB"}
    assert {r.LAST_UPDATED for r in two} == {datetime.datetime(2024, 2, 1)}
    three = [r for r in rows if r.SSN == 3]
    assert three[0].LAST_UPDATED is None
    again = accounts.apply_changes(holders(spark), edits(spark), as_of)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_merge_is_idempotent_and_order_free(spark):
    h = holders(spark)
    a, b = h.where(F.col("LAST_UPDATED") < "2020-06-01"), h.where(~(F.col("LAST_UPDATED") < "2020-06-01")
                                                                  | F.col("LAST_UPDATED").isNull())
    empty = spark.createDataFrame([], h.schema)
    ab = accounts.merge_cardholders(accounts.merge_cardholders(empty, a), b)
    ba = accounts.merge_cardholders(accounts.merge_cardholders(empty, b), a)
    aba = accounts.merge_cardholders(ab, a)
    def norm(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert norm(ab) == norm(ba) == norm(aba)
    keys = [(r.SSN, r.CREDIT_CARD_NO) for r in ab.collect()]
    assert sorted(keys) == [(1, "4000000000000001"), (1, "4000000000000002"), (2, "4000000000000003")]
    assert [r.FULL_STREET_ADDRESS for r in ab.collect() if r.CREDIT_CARD_NO == "4000000000000001"] == ["1 Oak"]
