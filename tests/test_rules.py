"""Column rules and text parsing on values chosen to sit on each rule's edge."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardrobe.functions import rules as R
from wardrobe.functions.normalize import normalized_email, normalized_phone
from wardrobe.functions.parsing import parse_day, parse_error, parse_price


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def fails(spark, values, ok):
    return evaluate(spark, values, lambda c: R.violates(ok(c)))


def test_phone(spark):
    assert fails(spark, ["+100200", "00100", "7", None], R.phone_ok) == [False] * 4
    assert fails(spark, ["+", "100 200", "1-2", "0900\n", "", "０９"], R.phone_ok) == [True] * 6


def test_email_final_dot_matches_any_character(spark):
    ok = ["a@example.com", "a@bcde", "a@b@cd", "A@EXAMPLE.COM", None, ""]
    bad = ["a@bcd", "a@b.c", "@example.com", "a.example.com", "á@example.com", "a@example.com\n"]
    assert fails(spark, ok, R.email_ok) == [False] * len(ok)
    assert fails(spark, bad, R.email_ok) == [True] * len(bad)


def test_house_number(spark):
    assert fails(spark, ["41", "3/6", "30\\62", None], R.house_number_ok) == [False] * 4
    assert fails(spark, ["7", "12a", "12/", "1/2/3", "12 3", "12\n"], R.house_number_ok) == [True] * 6


def test_postal_code(spark):
    assert fails(spark, ["01234", None], R.postal_code_ok) == [False, False]
    assert fails(spark, ["1234", "12 34", "123456", ""], R.postal_code_ok) == [True] * 4


def test_width_counts_utf8_bytes(spark):
    values = ["a" * 50, "á" * 25, "a" * 51, "á" * 26, None]
    assert evaluate(spark, values, lambda c: R.too_wide(c, 50)) == [False, False, True, True, False]


def test_required_counts_empty_text_but_not_spaces(spark):
    assert evaluate(spark, ["x", "", " ", None], R.missing) == [False, True, False, True]


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("0.004", "0.005", "-1.000", "0.010")], "p decimal(12,3)")
    got = [r[0] for r in df.select(R.violates(R.positive_ok(R.money("p")))).collect()]
    assert got == [True, False, True, False]


@pytest.mark.parametrize("text,expected", [
    ("4,5", Decimal("4.50")), ("99999999,99", Decimal("99999999.99")), ("-5,00", Decimal("-5.00")),
    ("0,00", Decimal("0.00")), ("abc", None), ("1,2,3", None), ("100000000,00", None),
    ("1.234,50", None), ("12.50", None), (" 4,5", None), ("4,555", None), (None, None),
])
def test_parse_price(spark, text, expected):
    assert evaluate(spark, [text], parse_price) == [expected]


def test_parse_day(spark):
    import datetime as dt
    got = evaluate(spark, ["2020-02-29", "2019-02-29", "2020-13-01", "25.09.2020", "2020-01-01 10:00:00",
                           " 2020-01-01", "n/a", None], parse_day)
    assert got == [dt.datetime(2020, 2, 29), None, None, None, None, None, None, None]


def test_parse_error_names_failed_columns(spark):
    df = spark.createDataFrame([("2020-01-01", "4,5"), ("bad", "4,5"), ("2020-01-01", "x"), ("bad", "x"),
                                (None, None)], "rented_at string, price string")
    got = [r[0] for r in df.select(parse_error()).collect()]
    assert got == [None, "rented_at", "price", "rented_at,price", None]


def test_normalized_contacts(spark):
    phones = ["+421 900 123 456", "00421900123456", "0900-123-456", "+", " ", None]
    assert evaluate(spark, phones, normalized_phone) == ["0900123456"] * 3 + [None, None, None]
    emails = ["  Ada@Example.COM\n", "", None]
    assert evaluate(spark, emails, normalized_email) == ["ada@example.com", None, None]
