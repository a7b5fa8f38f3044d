"""Typing the all-text history: one output row per history row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (parse_load_time, parse_price, parse_rating,
                                 parse_reviews)


def clean_restaurants(staging: DataFrame) -> DataFrame:
    """Parse rating, reviews and load time; the four text columns pass through."""
    return staging.select(
        "restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
        parse_rating("rating").alias("rating"),
        parse_reviews("reviews").alias("reviews"),
        parse_load_time("uploaded_at").alias("uploaded_at"),
    )


def clean_menu(staging: DataFrame) -> DataFrame:
    """Parse price and load time; the three key columns pass through."""
    return staging.select(
        "restaurant_id", "menu_item_name", "menu_item_desc",
        parse_price("menu_item_price").alias("menu_item_price"),
        parse_load_time("uploaded_at").alias("uploaded_at"),
    )


def typed_restaurants_with_text(staging: DataFrame) -> DataFrame:
    """Typed restaurant rows that also keep the raw rating, reviews and load-time text.

    The raw text lets version order break ties between rows that type alike and
    lets callers report original load times.
    """
    return staging.select(
        "restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
        parse_rating("rating").alias("rating"),
        parse_reviews("reviews").alias("reviews"),
        parse_load_time("uploaded_at").alias("uploaded_at"),
        F.col("rating").alias("rating_text"),
        F.col("reviews").alias("reviews_text"),
        F.col("uploaded_at").alias("uploaded_at_text"),
    )


def typed_menu_with_text(staging: DataFrame) -> DataFrame:
    """Typed menu rows that also keep the raw price and load-time text."""
    return staging.select(
        "restaurant_id", "menu_item_name", "menu_item_desc",
        parse_price("menu_item_price").alias("menu_item_price"),
        parse_load_time("uploaded_at").alias("uploaded_at"),
        F.col("menu_item_price").alias("price_text"),
        F.col("uploaded_at").alias("uploaded_at_text"),
    )
