"""Scalar expressions on hand-picked values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions import (
    date_buckets, format_count, format_money, normalize_header, parse_dates, parse_id,
    round_money, safe_ratio, strip,
)
from tillsight.operators.cleaning import fill_unknown, normalize_columns, normalized_names


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_header():
    assert normalize_header(" Store ID ") == "store_id"
    assert normalize_header("Unit-Price ($)") == "unitprice_"
    assert normalize_header("a  b") == "a__b"
    assert normalize_header(" Product Retail Price ($) ") == "product_retail_price_"


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Store ID", "Region-ID"])
    assert normalize_columns(df).columns == ["store_id", "regionid"]
    with pytest.raises(ValueError, match="store_id"):
        normalized_names(["Store ID", "store_id "])


def test_parse_dates(spark):
    values = ["1/2/1997", "01/02/1997", "2/30/1997", "13/5/1997", " 3/7/1998\t", "", None,
              "not a date", "001/02/1997", "1/2/97"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_dates("x")).collect()]
    assert got == [dt.date(1997, 1, 2), dt.date(1997, 1, 2), None, None, dt.date(1998, 3, 7),
                   None, None, None, None, None]


def test_week_start_is_monday_before(spark):
    days = [dt.date(1997, 1, 1), dt.date(1998, 1, 1), dt.date(1998, 12, 31), dt.date(1997, 1, 6)]
    df = one_column(spark, days, "date")
    got = [r[0] for r in df.select(date_buckets(F.col("x"))["week_start"]).collect()]
    assert got == [dt.date(1996, 12, 30), dt.date(1997, 12, 29), dt.date(1998, 12, 28),
                   dt.date(1997, 1, 6)]


def test_strip_and_fill_unknown(spark):
    df = one_column(spark, [None, " a\t", " ", "　b "], "string")
    got = [r[0] for r in fill_unknown(df, ["x"]).collect()]
    assert got == ["Unknown", "a", "", "b"]
    assert [r[0] for r in df.select(strip("x")).collect()] == [None, "a", "", "b"]


def test_parse_id(spark):
    df = one_column(spark, [" 812", "812 ", "", None, "8.0", "abc", "0012", "99999999999999999999"],
                    "string")
    assert [r[0] for r in df.select(parse_id("x")).collect()] == [812, 812, None, None, None,
                                                                  None, 12, None]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(10, 4), (10, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"))).collect()] == [2.5, 10.0]


def test_round_money_half_even_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("2.675"),), (Decimal("0.135"),)],
                               "x decimal(18,6)")
    assert [float(r[0]) for r in df.select(round_money(F.col("x"))).collect()] == [0.12, 2.68, 0.14]


def test_display_strings(spark):
    df = spark.createDataFrame([(Decimal("-1234.5"), 1234567)], "m decimal(18,6), c bigint")
    r = df.select(format_money(F.col("m")), format_count(F.col("c"))).first()
    assert tuple(r) == ("$-1,234.50", "1,234,567")
