"""Versions of restaurants and menu items over the append-only history.

A version is a distinct history row; an entity's versions are ordered newest
first by parsed load time, with a fixed tiebreak so that two rows of one batch
with the same key always give the same answer.

Plans: the history is shuffled and sorted once, by entity key and version order.
Copies of a row are neighbours in that order and are dropped there, so no task
has to hold the different rows it has seen. Rank and "previous version" come
from a window over the same order instead of the self-join a SQL model would
write. The current-version operators keep each key's two
newest versions with a rank filter, which Spark turns into a partial group
limit before that shuffle, so even a key with a very large share of the
versions sends at most two rows per map task across the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MENU_ITEM_KEY, RESTAURANT_KEY
from .cleaning import typed_menu_with_text, typed_restaurants_with_text


def restaurant_order() -> list[Column]:
    """Newest first: load time, then name, area, cuisine, rating, reviews, NULL last.

    The raw text columns come last so distinct history rows never tie.
    """
    cols = ["uploaded_at", "restaurant_name", "restaurant_area", "restaurant_cuisine",
            "rating", "reviews", "rating_text", "reviews_text", "uploaded_at_text"]
    return [F.col(c).desc_nulls_last() for c in cols]


def menu_order() -> list[Column]:
    """Newest first: load time, then price descending, NULL last; raw text breaks the rest."""
    cols = ["uploaded_at", "menu_item_price", "price_text", "uploaded_at_text"]
    return [F.col(c).desc_nulls_last() for c in cols]


def _all_keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def without_copies(typed: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Each different row once (NULL equal to NULL). ``order`` must tell all different rows of a ``key`` apart."""
    w = Window.partitionBy(*key).orderBy(*order)
    values = [c for c in typed.columns if c not in key]
    before = typed.withColumns({"_place": F.row_number().over(w)} | {f"_before_{c}": F.lag(c).over(w) for c in values})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_before_{c}")) for c in values))
    return before.filter((F.col("_place") == 1) | ~same).select(*typed.columns)


def restaurant_versions(staging: DataFrame) -> DataFrame:
    """Every distinct restaurant row, ranked newest first, with the next-older version."""
    typed = without_copies(typed_restaurants_with_text(staging), RESTAURANT_KEY, restaurant_order())
    w = Window.partitionBy(*RESTAURANT_KEY).orderBy(*restaurant_order())
    ranked = typed.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("version_rank"),
        F.lead("rating").over(w).alias("prev_rating"),
        F.lead("reviews").over(w).alias("prev_reviews"),
        F.lead("uploaded_at").over(w).alias("prev_uploaded_at"),
    )
    return ranked.select(
        "restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
        "rating", "reviews", "uploaded_at", "version_rank", "prev_rating",
        "prev_reviews", "prev_uploaded_at",
        (F.col("rating") - F.col("prev_rating")).cast("decimal(18,4)").alias("rating_change"),
        (F.col("reviews") - F.col("prev_reviews")).alias("review_change"),
    )


def menu_versions(staging: DataFrame) -> DataFrame:
    """Every distinct menu row, ranked newest first, with previous price and load time.

    The previous price (and so the change) is NULL whenever the description is
    NULL: a NULL key part never matches an older version. The previous load
    time is kept for those items.
    """
    typed = without_copies(typed_menu_with_text(staging), MENU_ITEM_KEY, menu_order())
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy(*menu_order())
    ranked = typed.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("version_rank"),
        F.when(_all_keys_present(MENU_ITEM_KEY), F.lead("menu_item_price").over(w))
        .alias("prev_price"),
        F.lead("uploaded_at_text").over(w).alias("prev_update_at"),
    )
    return ranked.select(
        *MENU_ITEM_KEY, "menu_item_price", "uploaded_at", "version_rank", "prev_price",
        (F.col("menu_item_price") - F.col("prev_price")).cast("decimal(18,4)")
        .alias("menu_item_price_change"),
        "prev_update_at",
    )


def two_newest(typed: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Each key's two newest distinct versions, with ``_rank`` 1 (newest) and 2.

    Identical history rows tie on every order column, so ``dense_rank`` gives
    copies the same rank; the distinct afterwards runs within the window's
    partitions and adds no exchange.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (typed.withColumn("_rank", F.dense_rank().over(w))
            .filter(F.col("_rank") <= 2)
            .distinct())


def restaurant_row(rating_before: Column, reviews_before: Column) -> list[Column]:
    """Columns of ``restaurants_current``, from a restaurant's newest version and values of the one before."""
    return [
        F.col("restaurant_id"), F.col("restaurant_name"), F.col("restaurant_area"), F.col("restaurant_cuisine"),
        F.col("rating"), rating_before.alias("prev_rating"),
        (F.col("rating") - rating_before).cast("decimal(18,4)").alias("rating_change"),
        F.col("reviews"), reviews_before.alias("prev_reviews"),
        (F.col("reviews") - reviews_before).alias("review_change"),
        F.lit(True).alias("current_record"),
        F.col("uploaded_at"),
    ]


def menu_row(price_before: Column, load_text_before: Column) -> list[Column]:
    """Columns of ``menu_current``, from an item's newest version and values of the one before."""
    comparable = F.when(_all_keys_present(MENU_ITEM_KEY), price_before)
    return [
        *(F.col(k) for k in MENU_ITEM_KEY), F.col("menu_item_price"),
        (F.col("menu_item_price") - comparable).cast("decimal(18,4)").alias("menu_item_price_change"),
        F.col("uploaded_at"), load_text_before.alias("prev_update_at"),
    ]


def current_restaurants_from_typed(typed: DataFrame, first: list[Column] | None = None) -> DataFrame:
    """``restaurants_current`` over typed versions (with raw text columns).

    ``first`` puts order columns ahead of the version order, for callers that
    mix new rows with already-current ones.
    """
    top = two_newest(typed, RESTAURANT_KEY, (first or []) + restaurant_order())
    w = Window.partitionBy(*RESTAURANT_KEY).orderBy("_rank")
    prev = top.select(
        "*",
        F.lead("rating").over(w).alias("prev_rating"),
        F.lead("reviews").over(w).alias("prev_reviews"),
    ).filter(F.col("_rank") == 1)
    return prev.select(*restaurant_row(F.col("prev_rating"), F.col("prev_reviews")))


def current_menu_from_typed(typed: DataFrame, first: list[Column] | None = None,
                            keep_load_text: bool = False) -> DataFrame:
    """``menu_current`` over typed versions (with raw text columns).

    With ``keep_load_text`` the row also carries ``uploaded_at_text``, the
    original text of its load time, which a later merge needs as the next
    version's ``prev_update_at``.
    """
    top = two_newest(typed, MENU_ITEM_KEY, (first or []) + menu_order())
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy("_rank")
    prev = top.select(
        "*",
        F.lead("menu_item_price").over(w).alias("_prev_price"),
        F.lead("uploaded_at_text").over(w).alias("prev_update_at"),
    ).filter(F.col("_rank") == 1)
    return prev.select(*menu_row(F.col("_prev_price"), F.col("prev_update_at")),
                       *(["uploaded_at_text"] if keep_load_text else []))


def restaurants_current(staging: DataFrame) -> DataFrame:
    """Latest version of each restaurant with the previous rating, reviews and changes."""
    return current_restaurants_from_typed(typed_restaurants_with_text(staging))


def menu_current(staging: DataFrame, keep_load_text: bool = False) -> DataFrame:
    """Latest version of each menu item with its price change and prior load-time text."""
    return current_menu_from_typed(typed_menu_with_text(staging),
                                   keep_load_text=keep_load_text)
