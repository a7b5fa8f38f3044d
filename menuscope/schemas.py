"""Declared schemas of the page tables and the all-text history tables."""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


RESTAURANT_TEXT_COLUMNS = ["restaurant_id", "restaurant_name", "restaurant_area",
                           "restaurant_cuisine", "rating", "reviews", "uploaded_at"]
MENU_TEXT_COLUMNS = ["restaurant_id", "menu_item_name", "menu_item_desc",
                     "menu_item_price", "uploaded_at"]

STAGING_RESTAURANTS = StructType(_text(*RESTAURANT_TEXT_COLUMNS))
STAGING_MENU = StructType(_text(*MENU_TEXT_COLUMNS))

LISTING_PAGES = StructType([
    StructField("fetch_id", LongType(), True),
    StructField("location", StringType(), True),
    StructField("page", IntegerType(), True),
    StructField("url", StringType(), True),
    StructField("final_url", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("html", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
])

MENU_PAGES = StructType([
    StructField("fetch_id", LongType(), True),
    StructField("restaurant_id", StringType(), True),
    StructField("url", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("html", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
])

TABLE_SCHEMAS = {
    "staging_restaurants": STAGING_RESTAURANTS,
    "staging_menu": STAGING_MENU,
    "listing_pages": LISTING_PAGES,
    "menu_pages": MENU_PAGES,
}

# Key of a restaurant and of a menu item. A NULL description is one item per
# restaurant and name: window partitions and group keys treat NULLs as equal.
RESTAURANT_KEY = ["restaurant_id"]
MENU_ITEM_KEY = ["restaurant_id", "menu_item_name", "menu_item_desc"]

# Longest value the history tables accept in a limited column.
MAX_TEXT_LENGTH = 255
