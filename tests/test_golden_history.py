"""A small invented history with hand-derived results for every report table.

T1..T3 are three load times a day apart. The rows cover the cases that are
easy to get wrong: a NULL description that never yields a price change, an
empty description that does, a dish last seen long ago that is still current,
an orphan menu, a restaurant without a menu, a mean of exactly 11.005 and a
band decided on an unrounded mean of 8.0033.
"""

from decimal import Decimal as D

import pytest

from menuscope.operators import marts, versions
from menuscope.schemas import STAGING_MENU, STAGING_RESTAURANTS

T1, T2, T3 = "2024-01-01 08:00:00", "2024-01-02 08:00:00", "2024-01-03 08:00:00"

RESTAURANTS = [
    ("a", "Alba", "Mitte", "Italian", "5.0/6", "10 reviews", T1),
    ("a", "Alba", "Mitte", "Italian", "5.2/6", "12 reviews", T2),
    ("a", "Alba", "Mitte", "Italian", "5.5/6", "20 reviews", T3),
    ("b", "Bruno", "Pankow", "Italian", None, None, T1),
    ("b", "Bruno", "Pankow", "Italian", "4/6", "3 reviews", T2),
    ("c", "Chai", "Mitte", "Thai", "4.8/6", None, T1),
    ("d", "Duna", "Wedding", "Greek", "3.0/6", "2 reviews", T1),
    ("d", "Duna", "Wedding", "Greek", None, None, T3),
]
MENU = [
    ("a", "Pizza", "tomato", "€7.00", T1),
    ("a", "Pizza", "tomato", "€7.50", T2),
    ("a", "Pizza", "tomato", "8,00 €", T3),
    ("a", "Pizza", "truffle", "€13.00", T3),
    ("a", "Soup", None, "€9.00", T2),
    ("a", "Soup", None, "€10.00", T3),
    ("a", "Special", "ask", "€15.00", T2),
    ("a", "Special", "ask", None, T3),
    ("a", "Steak", "grilled", "€13.02", T1),
    ("c", "Curry", "red", "€8.00", T1),
    ("c", "Noodles", "rice", "€8.00", T1),
    ("c", "Satay", "", "€8.01", T1),
    ("d", "Meze", "mixed", None, T3),
    ("z", "Orphan", "plain", "€5.00", T1),
]


@pytest.fixture(scope="module")
def history(spark):
    r = spark.createDataFrame(RESTAURANTS, STAGING_RESTAURANTS)
    m = spark.createDataFrame(MENU, STAGING_MENU)
    rc = versions.restaurants_current(r)
    mc = versions.menu_current(m)
    return r, m, rc, mc, marts.overview(rc, mc)


def _by_key(df, *key):
    return {tuple(row[k] for k in key): row for row in df.collect()}


def test_restaurants_current(history):
    rc = _by_key(history[2], "restaurant_id")
    assert set(rc) == {("a",), ("b",), ("c",), ("d",)}
    a = rc[("a",)]
    assert (a.rating, a.prev_rating, a.rating_change) == (D("5.5"), D("5.2"), D("0.3"))
    assert (a.reviews, a.prev_reviews, a.review_change) == (20, 12, 8)
    b = rc[("b",)]
    assert (b.rating, b.prev_rating, b.rating_change, b.prev_reviews) == (D(4), None, None, None)
    d = rc[("d",)]
    assert (d.rating, d.prev_rating, d.rating_change, d.prev_reviews) == (None, D(3), None, 2)
    assert all(row.current_record for row in rc.values())


def test_menu_current(history):
    mc = _by_key(history[3], "restaurant_id", "menu_item_name", "menu_item_desc")
    assert len(mc) == 10
    pizza = mc[("a", "Pizza", "tomato")]
    assert (pizza.menu_item_price, pizza.menu_item_price_change, pizza.prev_update_at) == \
        (D("8"), D("0.5"), T2)
    soup = mc[("a", "Soup", None)]
    assert (soup.menu_item_price, soup.menu_item_price_change, soup.prev_update_at) == \
        (D(10), None, T2)
    special = mc[("a", "Special", "ask")]
    assert (special.menu_item_price, special.menu_item_price_change) == (None, None)
    assert mc[("a", "Steak", "grilled")].uploaded_at.isoformat(" ") == T1
    assert mc[("c", "Satay", "")].menu_item_price == D("8.01")


def test_overview(history):
    rows = history[4].collect()
    assert len(rows) == 10
    assert {r.restaurant_id for r in rows} == {"a", "b", "c", "d"}
    b = [r for r in rows if r.restaurant_id == "b"]
    assert len(b) == 1 and b[0].menu_item_name is None and b[0].menu_data_uploaded_at is None


def test_price_by_restaurant(history):
    got = _by_key(marts.price_by_restaurant(history[3]), "restaurant_id")
    assert {k[0]: (v.average_price, v.number_of_menu_items) for k, v in got.items()} == {
        "a": (D("11.01"), 4), "c": (D("8.00"), 3), "z": (D("5.00"), 1)}


def test_menu_size_by_cuisine(history):
    got = _by_key(marts.menu_size_by_cuisine(history[2], history[3]), "restaurant_cuisine")
    assert {k[0]: (v.avg_items, v.number_of_restaurants) for k, v in got.items()} == {
        "Italian": (3, 2), "Thai": (3, 1), "Greek": (1, 1)}


def test_price_profile_by_cuisine(history):
    got = _by_key(marts.price_profile_by_cuisine(history[4]), "restaurant_cuisine")
    assert {k[0]: tuple(v)[1:] for k, v in got.items()} == {
        "Italian": (4, D("11.01"), "High Price", 1, 1, 1, 1),
        "Thai": (3, D("8.00"), "Medium Price", 2, 1, 0, 0)}


def test_ratings_by_cuisine(history):
    got = _by_key(marts.ratings_by_cuisine(history[2]), "restaurant_cuisine")
    assert {k[0]: tuple(v)[1:] for k, v in got.items()} == {
        "Italian": (D("4.75"), 23, 2), "Thai": (D("4.80"), None, 1)}


def test_tie_in_one_batch_takes_higher_price(spark):
    m = spark.createDataFrame([("a", "Dish", "x", "€3.00", T1), ("a", "Dish", "x", "€5.00", T1)],
                              STAGING_MENU)
    row = versions.menu_current(m).collect()[0]
    assert (row.menu_item_price, row.menu_item_price_change, row.prev_update_at) == (D(5), D(2), T1)


def test_repeated_rows_count_once(spark):
    rows = RESTAURANTS + RESTAURANTS[:3]
    rc = _by_key(versions.restaurants_current(spark.createDataFrame(rows, STAGING_RESTAURANTS)),
                 "restaurant_id")
    assert rc[("a",)].prev_rating == D("5.2")
