"""Which fetched pages of a crawl are read.

Listing pages: per location, a page that answers 200 at a different address
than asked (the site redirects past the last page) ends the listing; page 1 is
kept even when redirected, and failed fetches are skipped without ending it.
Menu pages: the 200 answers for restaurants that this crawl's listing names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_end_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per location: the lowest page above 1 that answered 200 from a
    redirected address (NULL when the listing never ended that way).

    Aggregates narrow columns only; HTML is never shuffled for this.
    """
    ends = F.when((F.col("page") > 1) & (F.col("status") == 200)
                  & (F.col("final_url") != F.col("url")), F.col("page"))
    return listing_pages.groupBy("location").agg(F.min(ends).alias("end_page"))


def accepted_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Listing page rows whose cards are ingested: status 200 and before the end page.

    The per-location end pages form a table with one row per location; Spark's
    adaptive planner broadcasts it when its measured size is small and falls
    back to a shuffle join (with skew splitting) when it is not.
    """
    return before_the_end(ok_pages(listing_pages), listing_pages)


def before_the_end(rows: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Those ``rows`` (with location and page) that lie before the end of their location's listing."""
    return (rows.join(listing_end_pages(listing_pages), "location", "inner")
            .filter(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
            .drop("end_page"))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages answered with status 200 (listing or menu)."""
    return pages.filter(F.col("status") == 200)


def menu_pages_for(menu_pages: DataFrame, restaurant_ids: DataFrame) -> DataFrame:
    """Menu pages answered 200 for one of ``restaurant_ids`` (exact text); all
    pages of a restaurant fetched more than once are kept."""
    return ok_pages(menu_pages).join(restaurant_ids, "restaurant_id", "left_semi")


def menu_fetch_list(restaurant_ids: DataFrame,
                    base: str = "https://tables.example.org/en/place/") -> DataFrame:
    """The menu page address of each restaurant id, unescaped and untrimmed."""
    return restaurant_ids.select(
        "restaurant_id",
        F.concat(F.lit(base), F.col("restaurant_id"), F.lit("/menu")).alias("menu_url"))


def listing_page_urls(pages_wanted: DataFrame,
                      template: str = "https://tables.example.org/en/result?destination={location}&page={page}"
                      ) -> DataFrame:
    """The address of each wanted (location, page): the table of listing pages to fetch.

    ``template`` holds ``{location}`` and ``{page}``; values are inserted unescaped.
    """
    parts = template.replace("{page}", "\u0000{page}\u0000").replace(
        "{location}", "\u0000{location}\u0000").split("\u0000")
    cols = [F.col("location") if p == "{location}" else F.col("page").cast("string")
            if p == "{page}" else F.lit(p) for p in parts if p != ""]
    return pages_wanted.select("location", "page", F.concat(*cols).alias("url"))


def _attempts(fetched: DataFrame, *keys: str) -> DataFrame:
    """Per page: number of fetches, whether one succeeded, and the latest one. Bodies are not read."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "status", "url"))
    return fetched.groupBy(*keys).agg(F.count("*").alias("attempts"), F.max(F.col("status") == 200).alias("arrived"), latest.alias("latest"))


def pages_to_refetch(listing_pages: DataFrame, menu_pages: DataFrame, wanted_menus: DataFrame) -> DataFrame:
    """Pages that no fetch has brought yet: listing pages before the end of their
    location's listing, and menu pages of ``wanted_menus`` (restaurant_id, menu_url),
    also those never fetched."""
    lost = before_the_end(_attempts(listing_pages, "location", "page").filter(~F.coalesce("arrived", F.lit(False))), listing_pages)
    menus = wanted_menus.join(_attempts(menu_pages, "restaurant_id"), "restaurant_id", "left").filter(~F.coalesce("arrived", F.lit(False)))
    return lost.select(F.lit("listing").alias("page_kind"), F.col("location").alias("target"), F.col("page").cast("int").alias("page"),
                       F.col("latest.url").alias("url"), "attempts", F.col("latest.status").alias("last_status")).unionByName(
        menus.select(F.lit("menu").alias("page_kind"), F.col("restaurant_id").alias("target"), F.lit(None).cast("int").alias("page"),
                     F.col("menu_url").alias("url"), F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"),
                     F.col("latest.status").alias("last_status")))
