"""Comparing restaurants with each other, and with themselves before the latest crawl."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.measures import exact_mean
from ..functions.parsing import parse_load_time, parse_price
from ..schemas import MENU_ITEM_KEY
from .dishes import with_dish_name
from .marts import price_by_restaurant


def price_position_by_restaurant(menu: DataFrame) -> DataFrame:
    """How dear each restaurant is compared with all others for the same dishes.

    A restaurant's mean price of a dish is divided by the mean price of all
    others that list it, and these ratios are averaged over its dishes; 1.1 means
    10 percent dearer. The mean of all others follows from the dish's sum without
    the restaurant's own price, so restaurants are never paired. Dishes that
    nobody else prices are left out.
    """
    priced = with_dish_name(menu.filter(F.col("menu_item_price") > 0))
    own = priced.groupBy("dish_name", "restaurant_id").agg(
        (F.sum(F.col("menu_item_price")).cast("double") / F.count("*")).alias("price"))
    market = own.groupBy("dish_name").agg(F.sum("price").alias("total"), F.count("*").alias("sellers")).filter("sellers > 1")
    others = (F.col("total") - F.col("price")) / (F.col("sellers") - 1)
    return own.join(market, "dish_name").groupBy("restaurant_id").agg(
        F.count("*").alias("compared_dishes"), F.avg(F.col("price") / others).alias("relative_price"))


def best_value_by_area(restaurants: DataFrame, menu: DataFrame) -> DataFrame:
    """Per district, the rated restaurants that no other one there beats on both mean price and rating.

    Only the best rating at each mean price can stay, and only if no lower price
    has as good a rating. So each district is reduced to one row per price, map
    side first, before its prices are put in order.
    """
    priced = price_by_restaurant(menu).select("restaurant_id", "average_price")
    rated = restaurants.filter(F.col("rating").isNotNull()).select("restaurant_id", "restaurant_name", "restaurant_area", "rating")
    candidates = rated.join(priced, "restaurant_id")
    cheaper = W.partitionBy("restaurant_area").orderBy("average_price").rowsBetween(W.unboundedPreceding, -1)
    best = (candidates.groupBy("restaurant_area", "average_price").agg(F.max("rating").alias("rating"))
            .withColumn("best_cheaper", F.max("rating").over(cheaper))
            .filter(F.col("best_cheaper").isNull() | (F.col("rating") > F.col("best_cheaper"))).drop("best_cheaper"))
    return candidates.join(best, ["restaurant_area", "average_price", "rating"]).select(
        "restaurant_id", "restaurant_name", "restaurant_area", "rating", "average_price")


def price_alerts_by_restaurant(staging_menu: DataFrame, threshold: Decimal = Decimal("0.20")) -> DataFrame:
    """Restaurants whose mean current price moved by more than ``threshold`` with the latest crawl.

    The mean before it comes from the same history without that crawl's rows.
    One aggregation by item, partly done where rows are read, finds both of an
    item's prices, so a restaurant with a huge menu is never in one task.
    """
    loaded = parse_load_time("uploaded_at")
    latest = staging_menu.agg(F.max(loaded).cast("string")).first()[0]
    is_latest = F.coalesce(F.col("loaded") == F.lit(latest).cast("timestamp_ntz"), F.lit(False))
    price = F.col("menu_item_price")
    versions = staging_menu.select(*MENU_ITEM_KEY, parse_price("menu_item_price").alias("menu_item_price"), loaded.alias("loaded"))
    # The newest version is the greatest (load time, price), with NULL last in both.
    items = versions.groupBy(*MENU_ITEM_KEY).agg(
        F.max(is_latest).alias("seen"), F.max(F.when(is_latest, price)).alias("latest_price"),
        F.max(F.when(~is_latest, F.struct("loaded", price))).alias("older"))
    older = F.col("older.menu_item_price")
    means = items.select("restaurant_id", "seen", older.alias("before"), F.when(F.col("seen"), F.col("latest_price")).otherwise(older).alias("now")) \
        .groupBy("restaurant_id").agg(F.max("seen").alias("seen"), *[
            exact_mean(when, 2).cast("decimal(18,2)").alias(name) for when, name in [("before", "previous_average_price"), ("now", "average_price")]])
    change = (F.col("average_price") - F.col("previous_average_price")).cast("decimal(18,2)")
    return means.filter(F.col("seen") & F.col("restaurant_id").isNotNull()).select(
        "restaurant_id", "previous_average_price", "average_price", change.alias("price_change")).filter(F.abs("price_change") > F.lit(threshold))
