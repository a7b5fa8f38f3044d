"""The seven report tables and the summaries built like them.

All summaries are hash aggregates: Spark aggregates each map task's rows
before the shuffle, so a cuisine, district or restaurant holding a large share
of the rows costs one partial row per task, not one shuffled row per item.
Row order is not part of any result; ``present`` sorts a report for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import (exact_mean, price_band_counts,
                                  price_band_of_mean, round_ratio)

OVERVIEW_RESTAURANT_COLUMNS = [
    "restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
    "rating", "prev_rating", "rating_change", "reviews", "review_change"]
OVERVIEW_MENU_COLUMNS = ["menu_item_name", "menu_item_desc", "menu_item_price",
                         "menu_item_price_change"]


def overview(restaurants: DataFrame, menu: DataFrame,
             menu_restaurant_ids: DataFrame | None = None) -> DataFrame:
    """Each current restaurant with each of its current items.

    A restaurant without items gives one row with NULL menu columns; items
    whose restaurant has no current row are dropped. Written as an inner join
    plus the restaurants no item names, rather than one left outer join: Spark
    can broadcast the small restaurant side of an inner join, or split a
    skewed key (a food hall's hundreds of stalls) on either side, which a left
    outer join with the restaurants preserved allows on neither.

    ``menu_restaurant_ids`` may give the restaurant ids that have items more
    cheaply (every id of the menu history has at least one current item, so
    its distinct ids are a one-column scan); by default they come from ``menu``.
    """
    r = restaurants.select(*OVERVIEW_RESTAURANT_COLUMNS,
                           F.col("uploaded_at").alias("restaurant_data_uploaded_at"))
    m = menu.select("restaurant_id", *OVERVIEW_MENU_COLUMNS,
                    F.col("uploaded_at").alias("menu_data_uploaded_at"))
    with_items = r.join(m, "restaurant_id", "inner")
    menu_ids = (m if menu_restaurant_ids is None else menu_restaurant_ids) \
        .select("restaurant_id").distinct()
    without_items = r.join(menu_ids, "restaurant_id", "left_anti").select(
        *OVERVIEW_RESTAURANT_COLUMNS,
        *[F.lit(None).cast(m.schema[c].dataType).alias(c) for c in OVERVIEW_MENU_COLUMNS],
        "restaurant_data_uploaded_at",
        F.lit(None).cast("timestamp_ntz").alias("menu_data_uploaded_at"),
    )
    cols = [*OVERVIEW_RESTAURANT_COLUMNS, *OVERVIEW_MENU_COLUMNS,
            "restaurant_data_uploaded_at", "menu_data_uploaded_at"]
    return with_items.select(*cols).unionByName(without_items.select(*cols))


def price_by_restaurant(menu: DataFrame) -> DataFrame:
    """Mean price (2 places) and number of priced current items per restaurant.

    Items whose restaurant has no restaurant row count too; unpriced items do not.
    """
    return (menu.filter(F.col("menu_item_price").isNotNull())
            .groupBy("restaurant_id")
            .agg(exact_mean("menu_item_price", 2).cast("decimal(18,2)").alias("average_price"),
                 F.count("*").alias("number_of_menu_items")))


def items_per_restaurant(restaurants: DataFrame, menu: DataFrame) -> DataFrame:
    """Current items per current restaurant, unpriced included, 0 without a menu.

    Items are counted before the join, partly where they are read, so a huge menu
    reaches it as one row.
    """
    counts = menu.groupBy("restaurant_id").agg(F.count("menu_item_name").alias("items"))
    return restaurants.select("restaurant_id", "restaurant_cuisine").join(counts, "restaurant_id", "left").select(
        "restaurant_id", "restaurant_cuisine", F.coalesce("items", F.lit(0).cast("bigint")).alias("number_of_menu_items"))


def menu_size_by_cuisine(restaurants: DataFrame, menu: DataFrame) -> DataFrame:
    """Mean menu size per restaurant (whole number, halves up) and restaurants per cuisine."""
    per_restaurant = items_per_restaurant(restaurants, menu)
    n = F.col("number_of_menu_items")
    return (per_restaurant.groupBy("restaurant_cuisine")
            .agg(round_ratio(F.sum(n), F.count(n), 0).cast("bigint").alias("avg_items"),
                 F.count("*").alias("number_of_restaurants")))


def price_profile(overview_df: DataFrame, group: str, count_name: str) -> DataFrame:
    """Priced current items per group: count, mean, band of the mean and band counts.

    The band uses the unrounded mean (sum <= bound * count), so a mean of
    8.0033 shows as 8.00 and is still 'Medium Price'.
    """
    price = F.col("menu_item_price")
    return (overview_df.filter(price.isNotNull())
            .groupBy(group)
            .agg(F.count("*").alias(count_name),
                 exact_mean(price, 2).cast("decimal(18,2)").alias("average_price"),
                 price_band_of_mean(F.sum(price), F.count(price)).alias("price_range"),
                 *price_band_counts(price)))


def price_profile_by_cuisine(overview_df: DataFrame) -> DataFrame:
    """Price profile per cuisine.

    ``number_of_restaurants`` counts priced items, not restaurants; the name is
    kept for compatibility with existing consumers of this report.
    """
    return price_profile(overview_df, "restaurant_cuisine", "number_of_restaurants")


def price_profile_by_area(overview_df: DataFrame) -> DataFrame:
    """Price profile per district."""
    return price_profile(overview_df, "restaurant_area", "number_of_items")


def ratings_by(restaurants: DataFrame, group: str) -> DataFrame:
    """Rated current restaurants per group: mean rating, total reviews, restaurants.

    ``number_of_ratings`` sums reviews and is NULL when every one is NULL. The
    input holds one row per restaurant_id, so counting rows counts distinct ids.
    """
    return (restaurants.filter(F.col("rating").isNotNull())
            .groupBy(group)
            .agg(exact_mean("rating", 2).cast("decimal(18,2)").alias("average_rating"),
                 F.sum("reviews").alias("number_of_ratings"),
                 F.count("*").alias("number_of_restaurants")))


def ratings_by_cuisine(restaurants: DataFrame) -> DataFrame:
    return ratings_by(restaurants, "restaurant_cuisine")


def ratings_by_area(restaurants: DataFrame) -> DataFrame:
    return ratings_by(restaurants, "restaurant_area")


# Presentation order of each report: the measure descending, then the group key.
REPORT_ORDER = {
    "price_by_restaurant": ["-number_of_menu_items", "restaurant_id"],
    "menu_size_by_cuisine": ["-avg_items", "restaurant_cuisine"],
    "ratings_by_cuisine": ["-number_of_restaurants", "restaurant_cuisine"],
    "price_profile_by_cuisine": ["restaurant_cuisine"],
}
# Where each summary report has its entry, its average and its number.
REPORT_LAYOUT = {
    "price_by_restaurant": ("restaurant_id", "average_price", "number_of_menu_items"),
    "menu_size_by_cuisine": ("restaurant_cuisine", "avg_items", "number_of_restaurants"),
    "ratings_by_cuisine": ("restaurant_cuisine", "average_rating", "number_of_restaurants"),
    "price_profile_by_cuisine": ("restaurant_cuisine", "average_price", "number_of_restaurants"),
}


def present(df: DataFrame, report: str) -> DataFrame:
    """Sort a report for display (NULLs last); stored tables stay unsorted."""
    order: list[Column] = []
    for c in REPORT_ORDER[report]:
        order.append(F.col(c[1:]).desc_nulls_last() if c.startswith("-")
                     else F.col(c).asc_nulls_last())
    return df.orderBy(*order)
