"""Column expressions on hand-made values, including malformed and null input."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.functions import (
    digits_only,
    flag,
    round_half_up_ratio,
    split_literal,
    title_without_year,
    trailing_year,
    utc_day,
    whole_number,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,title,year", [
    ("Toy Box (1995)", "Toy Box", 1995),
    ("Nine (N1ne) (1995)", "Nine (N1ne)", 1995),
    ("(300) Nights (2009)", "(300) Nights", 2009),
    ("Heat (1995) ", "Heat", 1995),
    ("Station 5", "Station 5", None),
    ("1999", "1999", None),
    ("(300) Nights", "(300) Nights", None),
    ("Show (2006-2007)", "Show (2006-2007)", None),
    ("Harbor, The (2001)", "Harbor, The", 2001),
    ("Film (½)", "Film (½)", None),
    (None, None, None),
])
def test_title_and_year(spark, value, title, year):
    assert one(spark, title_without_year, value) == title
    assert one(spark, trailing_year, value) == year


@pytest.mark.parametrize("value,expected", [
    ("tt0089808", "0089808"), ("tt", ""), ("tt10000050", "10000050"), ("nm0000001", "0000001"),
    ("tt١٢", ""), (None, None),
])
def test_digits_only(spark, value, expected):
    assert one(spark, digits_only, value) == expected


@pytest.mark.parametrize("value,delimiter,expected", [
    ("Documentary, Short", ",", ["Documentary", " Short"]),
    ("", ",", [""]),
    ("A||B", "|", ["A", "", "B"]),
    ("Comedy|Fantasy", "|", ["Comedy", "Fantasy"]),
    ("(no genres listed)", "|", ["(no genres listed)"]),
    (None, "|", None),
])
def test_split_literal(spark, value, delimiter, expected):
    assert one(spark, lambda c: split_literal(c, delimiter), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("2017", 2017), ("-5", -5), ("\\N", None), ("", None), (" 12", None), ("7.0", None), ("2017\n", None),
    ("99999999999", None), (None, None),
])
def test_whole_number(spark, value, expected):
    assert one(spark, whole_number, value) == expected


@pytest.mark.parametrize("value,expected", [("1", True), ("0", False), ("\\N", None), ("true", None)])
def test_flag(spark, value, expected):
    assert one(spark, flag, value) == expected


@pytest.mark.parametrize("n,d,places,expected", [
    (465, 100, 1, 4.7),
    (7125, 1000, 2, 7.13),
    (1005, 1000, 2, 1.01),
    (74, 8, 1, 9.3),
    (-465, 100, 1, -4.7),
    (1, 3, 1, 0.3),
    (5, 0, 1, None),
])
def test_round_half_up_ratio(spark, n, d, places, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    got = df.select(round_half_up_ratio(F.col("n"), F.col("d"), places).alias("r")).first().r
    assert got == expected


def test_blend_tie_rounds_up(spark):
    # 4.1 from 48 votes and 24 site ratings summing to 69: exactly 4.65.
    n = 41 * 48 * 24 * 100_000 + 2 * 69_000_000 * 24
    d = 1_000_000 * (48 + 24) * 24
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(round_half_up_ratio(F.col("n"), F.col("d"), 1).alias("r")).first().r == 4.7


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, utc_day, 86399, "bigint") == datetime.date(1970, 1, 1)
        assert one(spark, utc_day, 86400, "bigint") == datetime.date(1970, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up id text for the test: ASCII and non-ASCII digits mixed with letters.
ID_TEXT = st.text(alphabet=st.sampled_from(list("tnm0123456789٣٤५६ x-_")), max_size=14)


@settings(max_examples=10, deadline=None)
@given(st.lists(ID_TEXT, min_size=1, max_size=50))
def test_digits_only_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(digits_only("v").alias("d")).collect()]
    assert got == ["".join(ch for ch in v if ch in "0123456789") for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab|, ")), max_size=10), min_size=1, max_size=30))
def test_split_literal_matches_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(split_literal("v", "|").alias("s")).collect()]
    assert got == [v.split("|") for v in values]
