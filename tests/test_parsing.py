"""Edge cases of the text parsers."""

from decimal import Decimal as D

import pytest

from menuscope.functions import parsing
from menuscope.functions import id_from_href, parse_price, parse_rating, parse_reviews
from menuscope.functions.parsing import parse_load_time


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("x")).first().x


@pytest.mark.parametrize("text,want", [("5.6/6", D("5.6")), ("6/6", D(6)), (None, None),
                                       ("New", None), ("5,2/6", None), ("", None),
                                       ("4/5", None), (" 5.5/6", D("5.5"))])
def test_rating(spark, text, want):
    assert _one(spark, parse_rating, text) == want


@pytest.mark.parametrize("text,want", [("20 reviews", 20), ("1 review", None),
                                       ("1,234 reviews", None), (None, None), ("", None)])
def test_reviews(spark, text, want):
    assert _one(spark, parse_reviews, text) == want


@pytest.mark.parametrize("text,want", [("€12.50", D("12.5")), ("12,50 €", D("12.5")),
                                       ("€1,234", D("1.234")), ("€15", D(15)),
                                       ("€1.234,50", None), ("from €5", None), ("", None),
                                       (" €5.00", None), ("€1.00005", D("1.0001"))])
def test_price(spark, text, want):
    assert _one(spark, parse_price, text) == want


@pytest.mark.parametrize("text,ok", [("2024-01-02 08:07:10.708709", True),
                                     ("2024-02-01 08:07:17", True),
                                     ("2024-02-30 08:00:00", False), ("yesterday", False),
                                     ("2024-01-02T08:07:10", False)])
def test_load_time(spark, text, ok):
    assert (_one(spark, parse_load_time, text) is not None) == ok


@pytest.mark.parametrize("href,want", [("/a/b/c?x=1", "c?x=1"), ("/a/b/", ""), ("c", "c")])
def test_id_from_href(spark, href, want):
    assert _one(spark, id_from_href, href) == want


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("5/6\n", "20 reviews\n", "€7.50\n", "2024-01-02 03:04:05\n")], "a string, b string, c string, d string").select(
        parsing.parse_rating("a"), parsing.parse_reviews("b"), parsing.parse_price("c"), parsing.parse_load_time("d")).first()
    assert list(row) == [None] * 4
