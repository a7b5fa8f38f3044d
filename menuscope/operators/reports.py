"""Reports over the current tables beyond the seven stored marts.

All are aggregations with partial (map-side) combine, top-k with a group
limit applied before the shuffle, or projections of the current tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import exact_mean, price_band, price_band_counts, round_ratio
from ..schemas import MENU_ITEM_KEY


def _priced(menu: DataFrame) -> DataFrame:
    return menu.filter(F.col("menu_item_price").isNotNull())


def price_bands_by_restaurant(menu_current: DataFrame) -> DataFrame:
    """Per restaurant: priced current items and their count in each price band."""
    return (_priced(menu_current).groupBy("restaurant_id")
            .agg(F.count("*").alias("items"), *price_band_counts("menu_item_price")))


def menu_item_price_bands(menu_current: DataFrame) -> DataFrame:
    """The price band label of every priced current item."""
    return _priced(menu_current).select(*MENU_ITEM_KEY, "menu_item_price",
                                        price_band("menu_item_price").alias("price_range"))


def top_price_increases(menu_current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` current items with the largest latest price increase.

    ``orderBy().limit()`` keeps the top ``k`` of every partition before merging
    them, so only ``k`` rows per task leave the executors.
    """
    ranked = (menu_current.filter(F.col("menu_item_price_change") > 0)
              .orderBy(F.col("menu_item_price_change").desc(), *[F.col(c).asc() for c in MENU_ITEM_KEY])
              .limit(k))
    w = Window.orderBy(F.col("menu_item_price_change").desc(), *[F.col(c).asc() for c in MENU_ITEM_KEY])
    return ranked.select(F.row_number().over(w).cast("bigint").alias("rank_no"), *MENU_ITEM_KEY,
                         "menu_item_price", "menu_item_price_change")


def top_rated_by_cuisine(restaurants_current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated current restaurants of each cuisine."""
    w = Window.partitionBy("restaurant_cuisine").orderBy(
        F.col("rating").desc(), F.col("reviews").desc_nulls_last(), F.col("restaurant_id").asc())
    return (restaurants_current.filter(F.col("rating").isNotNull())
            .withColumn("rank_no", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank_no") <= k)
            .select("restaurant_cuisine", "rank_no", "restaurant_id", "restaurant_name",
                    "rating", "reviews"))


def rating_drop_alerts(restaurants_current: DataFrame, drop: str = "0.3") -> DataFrame:
    """Current restaurants whose rating fell by at least ``drop`` since their previous version."""
    limit = F.lit(-Decimal(drop))
    return (restaurants_current.filter(F.col("rating_change").isNotNull()
                                       & (F.col("rating_change") <= limit))
            .select("restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
                    "rating", "prev_rating", "rating_change"))


def cuisine_area_rollup(overview: DataFrame) -> DataFrame:
    """Priced items per cuisine and district, with cuisine subtotals and a grand total.

    Items are first summed per (cuisine, district, restaurant) with map-side
    combine; the subtotals and the distinct restaurant counts are then taken
    over those partial rows, so the rollup's row expansion never touches the
    items themselves. The grand total is a global aggregate and so exists even
    when nothing is priced.
    """
    price = F.col("menu_item_price")
    keys = ["restaurant_cuisine", "restaurant_area"]
    per_restaurant = (_priced(overview).groupBy(*keys, "restaurant_id")
                      .agg(F.count("*").alias("n"),
                           F.sum((price * F.lit(10 ** 4)).cast("decimal(38,0)")).alias("s")))

    def measures():
        return [F.sum("n").cast("bigint").alias("items"),
                F.count_distinct("restaurant_id").alias("restaurants"),
                round_ratio(F.sum("s"), F.sum("n") * F.lit(10 ** 4), 2)
                .cast("decimal(18,2)").alias("average_price")]

    groups = (per_restaurant.rollup(*keys).agg(*measures(), F.grouping_id().alias("_level"))
              .filter(F.col("_level") < 3).drop("_level"))
    total = per_restaurant.agg(*measures()).select(
        *[F.lit(None).cast("string").alias(k) for k in keys], "items", "restaurants", "average_price")
    return groups.unionByName(total.select(
        *keys, F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), "restaurants",
        "average_price"))


def price_quantiles_by_cuisine(overview: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of priced items per cuisine, with min and max.

    The q-quantile is the smallest price whose running count reaches q * n.
    Prices are first counted per (cuisine, price), which aggregates before the
    shuffle, so the running-count window sees one row per distinct price of a
    cuisine however many items share it; comparisons use whole numbers.
    """
    counts = (_priced(overview).groupBy("restaurant_cuisine", "menu_item_price")
              .agg(F.count("*").alias("_k")))
    run = Window.partitionBy("restaurant_cuisine").orderBy("menu_item_price") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("restaurant_cuisine")
    cum = counts.select("*", F.sum("_k").over(run).alias("_cum"), F.sum("_k").over(whole).alias("_n"))
    price = F.col("menu_item_price")
    return (cum.groupBy("restaurant_cuisine")
            .agg(F.first("_n").alias("items"),
                 F.min(F.when(2 * F.col("_cum") >= F.col("_n"), price)).alias("median_price"),
                 F.min(F.when(10 * F.col("_cum") >= 9 * F.col("_n"), price)).alias("p90_price"),
                 F.min(price).alias("min_price"), F.max(price).alias("max_price")))


def approx_price_quantiles_by_cuisine(overview: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per cuisine with a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group whose rank error is
    at most n / ``accuracy``.
    """
    return (_priced(overview).groupBy("restaurant_cuisine")
            .agg(F.count("*").alias("items"),
                 F.percentile_approx("menu_item_price", [0.5, 0.9], accuracy).alias("_q"))
            .select("restaurant_cuisine", "items",
                    F.col("_q")[0].cast("decimal(18,4)").alias("median_price"),
                    F.col("_q")[1].cast("decimal(18,4)").alias("p90_price")))


def price_dispersion_by_restaurant(menu_current: DataFrame) -> DataFrame:
    """Per restaurant: priced items, cheapest, dearest and population standard deviation."""
    return (_priced(menu_current).groupBy("restaurant_id")
            .agg(F.count("*").alias("items"), F.min("menu_item_price").alias("min_price"),
                 F.max("menu_item_price").alias("max_price"),
                 F.stddev_pop(F.col("menu_item_price").cast("double")).alias("price_stddev")))


def weighted_ratings_by_cuisine(restaurants_current: DataFrame) -> DataFrame:
    """Review-weighted mean rating per cuisine, exact to 2 places."""
    rated = restaurants_current.filter(F.col("rating").isNotNull() & (F.col("reviews") > 0))
    weighted = (F.col("rating") * F.lit(10 ** 4)).cast("decimal(38,0)") * F.col("reviews")
    return (rated.groupBy("restaurant_cuisine")
            .agg(F.count("*").alias("restaurants"), F.sum("reviews").alias("total_reviews"),
                 F.sum(weighted.cast("decimal(38,0)")).alias("_w"))
            .select("restaurant_cuisine", "restaurants", "total_reviews",
                    round_ratio(F.col("_w"), F.col("total_reviews") * F.lit(10 ** 4), 2)
                    .cast("decimal(18,2)").alias("weighted_rating")))


def cuisine_share_by_area(restaurants_current: DataFrame) -> DataFrame:
    """Current restaurants per district and cuisine, and the cuisine's share of the district."""
    pairs = restaurants_current.groupBy("restaurant_area", "restaurant_cuisine") \
        .agg(F.count("*").alias("restaurants"))
    w = Window.partitionBy("restaurant_area")
    return pairs.withColumn("share", F.col("restaurants") / F.sum("restaurants").over(w))


def unpriced_item_share_by_cuisine(overview: DataFrame) -> DataFrame:
    """Per cuisine: current items, those without a price and their share."""
    return (overview.filter(F.col("menu_item_name").isNotNull()).groupBy("restaurant_cuisine")
            .agg(F.count("*").alias("items"),
                 F.count_if(F.col("menu_item_price").isNull()).alias("unpriced_items"))
            .withColumn("unpriced_share", F.col("unpriced_items") / F.col("items")))


def price_change_by_cuisine(overview: DataFrame) -> DataFrame:
    """Per cuisine: items raised, lowered or kept at their latest version, and the mean change."""
    change = F.col("menu_item_price_change")
    return (overview.filter(change.isNotNull()).groupBy("restaurant_cuisine")
            .agg(F.count("*").alias("items"), F.count_if(change > 0).alias("raised"),
                 F.count_if(change < 0).alias("lowered"), F.count_if(change == 0).alias("unchanged"),
                 exact_mean(change, 2).cast("decimal(18,2)").alias("average_change")))
