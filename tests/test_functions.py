from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    clean_date, clean_decimal, clean_integer, currency_text, pct, round_div, tier,
    from_windows1252_latin1, to_windows1252_latin1,
)
from starmart.functions.tiers import INVOICE_SEGMENTS


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_integer_accepts_only_digits(spark):
    df = one_column(spark, [" 7 ", "", "x", "1.5", "-12", "99999999999", None, "L-7", "+3"])
    got = [r[0] for r in df.select(clean_integer("v", "int")).collect()]
    assert got == [7, None, None, None, -12, None, None, None, None]


def test_clean_decimal_commas_and_thousands(spark):
    df = one_column(spark, ["12,5", "1.234,56", " -0,005 ", "1e2", "12.", ".5", "3.14159"])
    got = [r[0] for r in df.select(clean_decimal("v", 18, 2)).collect()]
    assert got == [D("12.50"), None, D("-0.01"), None, None, None, D("3.14")]


def test_clean_decimal_replaces_commas_without_looking_up_every_character(spark):
    df = one_column(spark, ["7,25", ",5", "1,2,3", "", None]).select(clean_decimal("v", 18, 2))
    assert [r[0] for r in df.collect()] == [D("7.25"), None, None, None, None]
    assert "translate(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_date_strict_calendar(spark):
    df = one_column(spark, ["2016-02-29", "2016-02-30", "05/03/2016", " 2016-03-01 ", "2016-2-3", "2016-02"])
    got = [str(r[0]) if r[0] else None for r in df.select(clean_date("v")).collect()]
    assert got == ["2016-02-29", None, None, "2016-03-01", None, None]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("12.344996", "1", "12.34"),
        ("2", "3", "0.67"),
        ("-2", "3", "-0.67"),
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("5", "0", None),
        ("0", "7", "0.00"),
    ],
)
def test_round_div_is_exact_half_away_from_zero(spark, a, b, expected):
    df = spark.createDataFrame([(D(a), D(b))], "a decimal(20,6), b decimal(20,6)")
    got = df.select(round_div("a", "b")).collect()[0][0]
    assert (str(got) if got is not None else None) == expected


def test_pct_rounds_once(spark):
    # 123449996 / 1e9 * 100 = 12.3449996 %, which double rounding would turn into 12.35.
    df = spark.createDataFrame([(D("1.23449996"), D("10"))], "a decimal(20,8), b decimal(20,8)")
    assert str(df.select(pct("a", "b")).collect()[0][0]) == "12.34"


def test_currency_text(spark):
    df = one_column(spark, [D("1234.5"), D("-3"), D("1234567.565"), None], "decimal(18,3)")
    got = [r[0] for r in df.select(currency_text("v")).collect()]
    assert got == ["$1,234.50", "-$3.00", "$1,234,567.57", None]


def test_tiers_limits(spark):
    df = one_column(spark, [0, 1, 4, 5, 19, 20, 21], "int")
    got = [r[0] for r in df.select(tier("v", INVOICE_SEGMENTS)).collect()]
    assert got == [None, "Nuevos", "Nuevos", "STANDARD", "STANDARD", "PREMIUM", "PREMIUM"]


def test_windows1252_round_trip(spark):
    text = "€ “quoted” – Ñandú … ‰"
    df = one_column(spark, [text])
    there = df.select(to_windows1252_latin1("v").alias("v"))
    # Every character now fits one ISO-8859-1 byte, equal to its Windows-1252 byte.
    encoded = there.collect()[0][0].encode("latin-1")
    assert encoded == text.encode("cp1252")
    back = there.select(from_windows1252_latin1("v")).collect()[0][0]
    assert back == text


def test_casts_refuse_a_trailing_line_break(spark):
    row = spark.range(1).select(
        clean_integer(F.lit("12\n")), clean_decimal(F.lit("1,5\n"), 18, 2), clean_date(F.lit("2016-01-01\n"))
    ).first()
    assert tuple(row) == (None, None, None)
