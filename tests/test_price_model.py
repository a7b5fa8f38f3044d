from decimal import Decimal
from math import log
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from menuscope.operators import price_model
from menuscope.plans import jobs

from .conftest import data_dir

MENU = "restaurant_id string, menu_item_name string, menu_item_desc string, menu_item_price decimal(18,2)"


def made_up_menu(spark, held_out_price="9.00"):
    """A menu invented for the test: r1 is cheap, r2 dear, r3 shows no price."""
    rows = [(r, f"Dish {i}", "four", Decimal(p) + i) for r, p in (("r1", "5.00"), ("r2", "20.00")) for i in range(8)]
    rows += [("r1", "Soup", "abc", Decimal(held_out_price)), ("r2", "Soup", "", Decimal(held_out_price)),
             ("r1", "Cake", "abc", None), ("r2", "Cake", None, None), ("r3", None, None, None), ("r1", "Free", "four", Decimal(0))]
    return spark.createDataFrame(rows, MENU)


def test_estimates_use_no_held_out_price(spark, scratch):
    runs = []
    for price in ("9.00", "900.00"):
        found = price_model.estimate_missing_prices(made_up_menu(spark, price), f"{scratch}/{price}").collect()
        runs.append({(r.restaurant_id, r.menu_item_name): (r.held_out, round(r.estimated_price, 6)) for r in found})
    assert runs[0] == runs[1]
    assert {k: v[0] for k, v in runs[0].items()} == {
        ("r1", "Soup"): True, ("r2", "Soup"): True, ("r1", "Cake"): False, ("r2", "Cake"): False, ("r3", None): False}
    assert all(price > 0 for _, price in runs[0].values())
    assert runs[0]["r1", "Cake"][1] < runs[0]["r2", "Cake"][1]


def test_levels_leave_out_the_own_price(spark):
    rows = [("r1", "a", log(4)), ("r1", "b", log(9)), ("r2", "a", log(20)), ("r2", "a", None), (None, "a", log(7)), ("r3", None, None)]
    items = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, restaurant_id string, dish_name string, log_price double")
    overall = mean(p for _, _, p in rows if p is not None)
    for found in price_model.with_price_levels(items).collect():
        for level, (key, weight) in price_model.LEVELS.items():
            at = 0 if key == "restaurant_id" else 1
            others = [p - overall for i, (*keys, p) in enumerate(rows)
                      if i != found.i and p is not None and keys[at] is not None and keys[at] == found[key]]
            assert found[level] == pytest.approx(sum(others) / (len(others) + weight))


def test_menu_without_prices_gives_null_estimates(spark, scratch):
    menu = made_up_menu(spark).withColumn("menu_item_price", F.lit(None).cast("decimal(18,2)"))
    found = price_model.estimate_missing_prices(menu, scratch + "/model").collect()
    assert len(found) == menu.count() and all(r.estimated_price is None for r in found)
    assert price_model.estimate_missing_prices(menu.limit(0), scratch + "/model").count() == 0


def test_estimates_beat_the_median_price(spark, scratch):
    folder = data_dir("sf0.01")
    found = jobs.estimate_missing_prices(spark, folder, scratch + "/model").collect()
    current = {tuple(r[k] for k in price_model.ITEM): r.menu_item_price for r in jobs.current_menu(spark, folder).collect()}
    held_out = {tuple(r[k] for k in price_model.ITEM): r.estimated_price for r in found if r.held_out}
    assert {k for k, p in current.items() if p is not None and k[2] is not None and len(k[2]) % 3 == 0} == set(held_out)
    assert {tuple(r[k] for k in price_model.ITEM) for r in found if not r.held_out} == {k for k, p in current.items() if p is None}
    middle = float(median(p for k, p in current.items() if p is not None and k not in held_out))
    error = mean(abs(p - float(current[k])) for k, p in held_out.items())
    assert error <= 0.97 * mean(abs(middle - float(current[k])) for k in held_out)
    assert PipelineModel.load(scratch + "/model").stages
