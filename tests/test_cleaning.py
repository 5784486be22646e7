"""Cleansing and validation expressions on small hand-built rows, odd values included (all made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from cardlake import functions as cf
from cardlake.plans import cleaning


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def test_pad_zip(spark):
    assert one_col(spark, ["501", "", "123456789", None, "02100"], cf.pad_zip) == \
        ["00501", "00000", "12345", None, "02100"]


def test_format_phone(spark):
    assert one_col(spark, ["2025550143", "20255", "202555014", None], cf.format_phone) == \
        ["(202)555-0143", "(202)55-", "(202)555-014", None]


def test_area_code_then_layout(spark):
    def fn(c):
        return cf.format_phone(cf.add_area_code(c))
    assert one_col(spark, ["5550143", "2025550143", None], fn) == ["(614)555-0143", "(202)555-0143", None]


def test_derive_time_id_and_month(spark):
    df = spark.createDataFrame([(2018, 7, 5), (2018, 2, 30), (2018, None, 5), (2019, 12, 31)], "y int, m int, d int")
    rows = df.select(cf.derive_time_id("y", "m", "d"), cf.year_month("y", "m")).collect()
    assert [tuple(r) for r in rows] == [("20180705", 201807), ("20180230", 201802), (None, None), ("20191231", 201912)]


def test_title_case_words(spark):
    values = ["mcDONALD", "o'neil", "mary-jane ann", "  PEQUA", "éLISE", None]
    assert one_col(spark, values, cf.title_case_words) == ["Mcdonald", "O'neil", "Mary-jane Ann", "  Pequa", "Élise", None]


def test_street_address(spark):
    df = spark.createDataFrame([("12", "Elm"), (None, "Elm"), (None, None)], "a string, s string")
    assert [r[0] for r in df.select(cf.compose_address("a", "s")).collect()] == ["12 Elm", "Elm", ""]


def test_split_camel_case(spark):
    assert one_col(spark, ["SanLuisObispo", "McAllen", "NYC", "New Haven", None], cf.split_city_words) == \
        ["San Luis Obispo", "Mc Allen", "NYC", "New Haven", None]


def test_normalize_phone(spark):
    assert one_col(spark, ["202.555.0143", "(202) 555-0143 ", None], cf.normalize_phone) == \
        ["(202)555-0143", "(202)555-0143", None]


def test_contact_checks(spark):
    assert one_col(spark, ["202.555.0143", "+1 202 555 0143", None, "(202)555-0143"], cf.ten_digit_phone) == \
        [True, False, False, True]
    assert one_col(spark, ["02100", "2100", "02100\n", " 02100", None], cf.five_digit_zip) == \
        [True, False, False, False, False]
    assert one_col(spark, ["a.b@x.io", "é@x.io", "a+b@x.io", "a@x", "a b@x.io", "A-1@x-y.co_m", None],
                   cf.valid_email) == [True, True, False, False, False, True, False]


def test_money_text(spark):
    df = spark.createDataFrame([(430.94,), (-5.0,), (5633.07,), (1234567.5,)], "v double")
    rows = df.select(cf.dollars("v"), cf.dollars_with_separators("v")).collect()
    assert [tuple(r) for r in rows] == [("$430.94", "$430.94"), ("$-5.00", "$-5.00"), ("$5633.07", "$5,633.07"),
                                        ("$1234567.50", "$1,234,567.50")]


def test_clean_transactions_keeps_every_row(spark):
    raw = spark.createDataFrame(
        [("4000", 5, 7, 2018, 1, 10, "Bills", 0.1, 1), ("4000", 5, 7, 2018, 1, 10, "Bills", 0.1, 1),
         ("4001", None, 7, 2018, None, None, None, None, 2)],
        "CREDIT_CARD_NO string, DAY int, MONTH int, YEAR int, CUST_SSN bigint, BRANCH_CODE bigint, "
        "TRANSACTION_TYPE string, TRANSACTION_VALUE double, TRANSACTION_ID bigint")
    out = cleaning.clean_transactions(raw)
    assert out.columns == ["CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
                           "TRANSACTION_ID", "TIMEID", "YEAR_MONTH"]
    rows = out.collect()
    assert len(rows) == 3
    assert rows[2]["TIMEID"] is None and rows[2]["YEAR_MONTH"] == 201807


def test_clean_cardholders_layout(spark):
    raw = spark.createDataFrame(
        [(900000001, "jo ANN", "MARIE", "o'LEYTA", "4000", None, "Elm St", "McAllen", "TX", "USA", "2100",
          "5550143", "a@b.co", datetime.datetime(2020, 1, 1))],
        "SSN bigint, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
        "APT_NO string, STREET_NAME string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, "
        "CUST_ZIP string, CUST_PHONE string, CUST_EMAIL string, LAST_UPDATED timestamp")
    r = cleaning.clean_customers(raw).first()
    assert (r.FIRST_NAME, r.MIDDLE_NAME, r.LAST_NAME) == ("Jo Ann", "marie", "O'leyta")
    assert (r.CUST_CITY, r.CUST_ZIP, r.CUST_PHONE, r.FULL_STREET_ADDRESS) == ("Mc Allen", "2100", "(614)555-0143",
                                                                              "Elm St")
