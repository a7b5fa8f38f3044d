"""Dishes and names compared across restaurants.

Dish and chain names are normalised (trimmed, inner white space collapsed,
lower-cased) so that spelling variants of one name meet in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import exact_mean, round_ratio
from ..functions.names import normalize_name


def with_dish_name(menu: DataFrame) -> DataFrame:
    return menu.withColumn("dish_name", normalize_name("menu_item_name"))


def dish_prices_across_restaurants(menu_current: DataFrame) -> DataFrame:
    """Per dish name: restaurants listing it, priced items, mean, lowest and highest price.

    Two aggregation levels, (dish, restaurant) then dish, count restaurants
    without a distinct-count expansion, and both combine map-side, so a dish
    on every menu never gathers its items in one place.
    """
    priced = with_dish_name(menu_current.filter(F.col("menu_item_price").isNotNull()))
    price = F.col("menu_item_price")
    per_restaurant = (priced.groupBy("dish_name", "restaurant_id")
                      .agg(F.count("*").alias("n"),
                           F.sum((price * F.lit(10 ** 4)).cast("decimal(38,0)")).alias("s"),
                           F.min(price).alias("lo"), F.max(price).alias("hi")))
    return (per_restaurant.groupBy("dish_name")
            .agg(F.count("*").alias("restaurants"), F.sum("n").alias("items"),
                 round_ratio(F.sum("s"), F.sum("n") * F.lit(10 ** 4), 2)
                 .cast("decimal(18,2)").alias("average_price"),
                 F.min("lo").alias("min_price"), F.max("hi").alias("max_price")))


def frequent_dish_names(menu_current: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` dish names listed by the most restaurants, priced or not."""
    counts = (with_dish_name(menu_current).groupBy("dish_name")
              .agg(F.count_distinct("restaurant_id").alias("restaurants")))
    order = [F.col("restaurants").desc(), F.col("dish_name").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank_no"),
                      "dish_name", "restaurants")


def chain_restaurants(restaurants_current: DataFrame) -> DataFrame:
    """Names shared by at least two current restaurants, with their districts and cuisines."""
    named = restaurants_current.withColumn("chain_name", normalize_name("restaurant_name"))
    return (named.groupBy("chain_name")
            .agg(F.count_distinct("restaurant_id").alias("restaurants"),
                 F.count_distinct("restaurant_area").alias("areas"),
                 F.count_distinct("restaurant_cuisine").alias("cuisines"))
            .filter(F.col("restaurants") >= 2))


def approx_distinct_dishes_by_cuisine(overview: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cuisine: exact restaurants and a HyperLogLog++ estimate of distinct dish names.

    ``rsd`` is the sketch's relative standard deviation; the sketches merge
    across tasks, so no cuisine's names are ever gathered in one place.
    """
    named = with_dish_name(overview.filter(F.col("menu_item_name").isNotNull()))
    # Counted apart, so that sketches are grouped by cuisine and not by restaurant.
    restaurants = (named.select(F.col("restaurant_cuisine").alias("cuisine"), "restaurant_id").distinct()
                   .groupBy("cuisine").agg(F.count("restaurant_id").alias("restaurants")))
    dishes = named.groupBy("restaurant_cuisine").agg(
        F.approx_count_distinct("dish_name", rsd).cast("double").alias("distinct_dishes_estimate"))
    return (dishes.join(restaurants, F.col("restaurant_cuisine").eqNullSafe(F.col("cuisine")))
            .select("restaurant_cuisine", "restaurants", "distinct_dishes_estimate"))


def approx_frequent_dish_names(menu_current: DataFrame, share: float = 0.005) -> DataFrame:
    """Dish names making up at least ``share`` of all current items, with their counts.

    Counts come from a hash aggregate with map-side combine, so they are exact
    (well inside any stated error) at the cost of one shuffle of partial
    counts; the total is one global aggregate.
    """
    named = with_dish_name(menu_current)
    total = named.agg(F.count("*").alias("n")).first()["n"]
    counts = named.groupBy("dish_name").agg(F.count("*").alias("estimated_items"))
    return counts.filter(F.col("estimated_items") >= F.lit(share * total))
