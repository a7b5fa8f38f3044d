"""From extracted records to batches of history rows.

A record missing a required field, or holding a value longer than the
history tables accept, is set aside with its page id, position and reason
instead of being appended. The rest get the batch's load time and are
deduplicated (NULL equal to NULL), nothing trimmed or parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MAX_TEXT_LENGTH, MENU_TEXT_COLUMNS, RESTAURANT_TEXT_COLUMNS
from .extract import extract_menu_items, extract_restaurants
from .pages import before_the_end, ok_pages

RESTAURANT_REQUIRED = ["restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine"]
RESTAURANT_LIMITED = ["restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
                      "rating", "reviews"]
MENU_REQUIRED = ["menu_item_name"]
MENU_LIMITED = ["menu_item_name", "menu_item_price"]


def rejection_reason(required: list[str], limited: list[str]) -> Column:
    """Why a record is set aside ('missing X', 'X over 255 characters'; several
    joined by '; '), NULL when it is valid."""
    checks = ([F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
              + [F.when(F.char_length(c) > MAX_TEXT_LENGTH,
                        F.lit(f"{c} over {MAX_TEXT_LENGTH} characters")) for c in limited])
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != "", reason)


def _validated(records: DataFrame, required: list[str], limited: list[str]) -> DataFrame:
    return records.withColumn("reason", rejection_reason(required, limited))


def listed_cards(listing_pages: DataFrame) -> DataFrame:
    """Every restaurant card of the accepted listing pages.

    All pages answered 200 are parsed where they are read. Where a location's
    listing ends is applied to the short records, so no page body is shuffled.
    """
    cards = extract_restaurants(ok_pages(listing_pages), carry=("location", "page"))
    return before_the_end(cards.withColumn("page", F.col("page").cast("int")), listing_pages).drop("location", "page")


def restaurant_records(listing_pages: DataFrame) -> DataFrame:
    """Cards of the accepted listing pages with a ``reason`` (NULL when valid)."""
    records = listed_cards(listing_pages)
    return _validated(records, RESTAURANT_REQUIRED, RESTAURANT_LIMITED)


def kept_restaurant_ids(restaurant_recs: DataFrame) -> DataFrame:
    """Distinct ids of the valid cards: the restaurants this crawl lists."""
    return restaurant_recs.filter(F.col("reason").isNull()).select("restaurant_id").distinct()


def menu_records(menu_pages: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Entries of the crawl's menu pages for listed restaurants, with a ``reason``.

    Pages are parsed first and the narrow records are then matched to the
    listed ids, so the id match shuffles short rows rather than page bodies.
    """
    records = extract_menu_items(ok_pages(menu_pages))
    records = records.join(listed_ids, "restaurant_id", "left_semi")
    return _validated(records, MENU_REQUIRED, MENU_LIMITED).select(
        "fetch_id", "position", "restaurant_id", "menu_item_name", "menu_item_desc",
        "menu_item_price", "reason")


def history_batch(records: DataFrame, columns: list[str], loaded_at: str) -> DataFrame:
    """Valid records stamped with one load time, each distinct row once."""
    data = [c for c in columns if c != "uploaded_at"]
    return (records.filter(F.col("reason").isNull())
            .select(*data, F.lit(loaded_at).alias("uploaded_at"))
            .distinct())


def restaurant_batch(restaurant_recs: DataFrame, loaded_at: str) -> DataFrame:
    return history_batch(restaurant_recs, RESTAURANT_TEXT_COLUMNS, loaded_at)


def menu_batch(menu_recs: DataFrame, loaded_at: str) -> DataFrame:
    return history_batch(menu_recs, MENU_TEXT_COLUMNS, loaded_at)


def quarantined(records: DataFrame, source: str) -> DataFrame:
    """Records set aside: source, page id, position, reason and the record itself."""
    return (records.filter(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "*"))


def length_violations(records: DataFrame, source: str, limited: list[str]) -> DataFrame:
    """One row per record and limited field longer than the history allows."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("bigint").alias("length"))
        for c in limited])).alias("cell")
    return (records.select("fetch_id", "position", cells)
            .select(F.lit(source).alias("source"), "fetch_id", "position", "cell.*")
            .filter(F.col("length") > MAX_TEXT_LENGTH))


def record_length_violations(listing_pages: DataFrame, menu_pages: DataFrame) -> DataFrame:
    """Over-long values of extracted restaurant and menu records.

    Menu records here are all entries of the 200 menu pages whose restaurant
    this crawl lists, as ingested.
    """
    restaurants = restaurant_records(listing_pages)
    menus = menu_records(menu_pages, kept_restaurant_ids(restaurants))
    return (length_violations(restaurants, "restaurant", RESTAURANT_LIMITED)
            .unionByName(length_violations(menus, "menu", MENU_LIMITED)))
