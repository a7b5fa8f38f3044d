"""Read-only jobs: each takes a session and the folder holding the project's
tables and returns the result as a DataFrame, ready to show, collect or write.

These are the queries a data team runs; the operators they chain live in
``menuscope.operators``. Jobs that write tables live in ``menuscope.plans.refresh``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (cleaning, clusters, comparisons, dishes, extract, history, ingest, marts,
                         model, pages, price_model, quality, reports, similarity, versions)
from ..session import checkpoint_root
from ..sources.tables import read_table


def staging_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_restaurants")


def staging_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_menu")


def current_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.restaurants_current(staging_restaurants(spark, data_dir))


def current_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.menu_current(staging_menu(spark, data_dir))


def current_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.overview(current_restaurants(spark, data_dir), current_menu(spark, data_dir),
                          staging_menu(spark, data_dir))


# --- typed history ---------------------------------------------------------

def clean_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant history with rating, reviews and load time parsed."""
    return cleaning.clean_restaurants(staging_restaurants(spark, data_dir))


def clean_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu history with price and load time parsed."""
    return cleaning.clean_menu(staging_menu(spark, data_dir))


# --- versions ----------------------------------------------------------------

def restaurants_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each restaurant with the change since the one before."""
    return current_restaurants(spark, data_dir)


def menu_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each menu item with its price change."""
    return current_menu(spark, data_dir)


def restaurant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of every restaurant, ranked newest first."""
    return versions.restaurant_versions(staging_restaurants(spark, data_dir))


def menu_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of every menu item, ranked newest first."""
    return versions.menu_versions(staging_menu(spark, data_dir))


# --- the seven report tables -----------------------------------------------

def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current restaurants joined to their current menu items."""
    return current_overview(spark, data_dir)


def price_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current price and number of priced items per restaurant."""
    return marts.price_by_restaurant(current_menu(spark, data_dir))


def items_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current menu items per current restaurant, 0 for restaurants without a menu."""
    return marts.items_per_restaurant(current_restaurants(spark, data_dir), current_menu(spark, data_dir))


def menu_size_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean menu size per cuisine and the number of restaurants behind it."""
    return marts.menu_size_by_cuisine(current_restaurants(spark, data_dir), current_menu(spark, data_dir))


def price_profile_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine: priced items, mean price, band of the mean, items per band."""
    return marts.price_profile_by_cuisine(current_overview(spark, data_dir))


def price_profile_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: priced items, mean price, band of the mean, items per band."""
    return marts.price_profile_by_area(current_overview(spark, data_dir))


def ratings_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine: mean current rating, total reviews, rated restaurants."""
    return marts.ratings_by_cuisine(current_restaurants(spark, data_dir))


def ratings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: mean current rating, total reviews, rated restaurants."""
    return marts.ratings_by_area(current_restaurants(spark, data_dir))


# --- history over time -------------------------------------------------------

# Default moment of the point-in-time views: mid-way through the sample history.
DEFAULT_AS_OF = dt.datetime(2024, 2, 15)


def restaurant_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each restaurant's distinct states."""
    return history.restaurant_history_scd2(staging_restaurants(spark, data_dir))


def menu_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each menu item's distinct prices."""
    return history.menu_history_scd2(staging_menu(spark, data_dir))


def restaurants_as_of(spark: SparkSession, data_dir: str,
                      at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every restaurant's state as it stood at ``at``."""
    return history.restaurants_as_of(staging_restaurants(spark, data_dir), at)


def menu_prices_as_of(spark: SparkSession, data_dir: str,
                      at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every menu item's price as it stood at ``at``."""
    return history.menu_prices_as_of(staging_menu(spark, data_dir), at)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of every item between consecutive load times."""
    return history.price_change_events(staging_menu(spark, data_dir))


def rating_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating change of every restaurant between consecutive versions."""
    return history.rating_change_events(staging_restaurants(spark, data_dir))


def restaurants_in_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants present in the most recent restaurant run."""
    return history.restaurants_in_latest_run(staging_restaurants(spark, data_dir))


def restaurants_missing_from_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current restaurants the latest run no longer listed."""
    return history.restaurants_missing_from_latest_run(staging_restaurants(spark, data_dir))


def restaurant_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant run: restaurants seen, new, rated and their mean rating."""
    return history.restaurant_run_summary(staging_restaurants(spark, data_dir))


def menu_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per menu run: restaurants, items, priced items, new items, distinct rows."""
    return history.menu_run_summary(staging_menu(spark, data_dir))


def menu_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items added, removed, repriced and unchanged between a restaurant's menu runs."""
    return history.menu_changes_between_runs(staging_menu(spark, data_dir))


def price_index_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained menu price index across load times."""
    return history.price_index_by_run(staging_menu(spark, data_dir))


def menu_item_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, sightings and price range of each menu item."""
    return history.menu_item_lifetimes(staging_menu(spark, data_dir))


def restaurant_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, runs seen and spanned, rating range of each restaurant."""
    return history.restaurant_lifetimes(staging_restaurants(spark, data_dir))


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews gained per day between each restaurant's two latest versions."""
    return history.review_velocity(staging_restaurants(spark, data_dir))


# --- data checks ---------------------------------------------------------------

def staging_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """History texts that fail their parse, with how often each occurs."""
    return quality.staging_parse_errors(staging_restaurants(spark, data_dir),
                                        staging_menu(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history column: NULL, empty, padded, over-long and unparseable counts."""
    return quality.data_quality_report(staging_restaurants(spark, data_dir),
                                       staging_menu(spark, data_dir))


def orphan_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids with menu rows but no restaurant row in the history."""
    return quality.orphan_menu_items(staging_menu(spark, data_dir),
                                     staging_restaurants(spark, data_dir),
                                     current_menu(spark, data_dir))


def restaurants_without_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current restaurants for which no menu row was ever loaded."""
    return quality.restaurants_without_menu(current_restaurants(spark, data_dir),
                                            staging_menu(spark, data_dir))


def dedupe_staging_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant history with repeated rows kept once, and their copy counts."""
    return quality.dedupe_history(staging_restaurants(spark, data_dir))


def dedupe_staging_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu history with repeated rows kept once, and their copy counts."""
    return quality.dedupe_history(staging_menu(spark, data_dir))


# --- reports over the current tables ------------------------------------------

def price_bands_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: priced current items per price band."""
    return reports.price_bands_by_restaurant(current_menu(spark, data_dir))


def menu_item_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of every priced current item."""
    return reports.menu_item_price_bands(current_menu(spark, data_dir))


def top_price_increases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k current items with the largest latest price increase."""
    return reports.top_price_increases(current_menu(spark, data_dir), k)


def top_rated_by_cuisine(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-rated current restaurants of each cuisine."""
    return reports.top_rated_by_cuisine(current_restaurants(spark, data_dir), k)


def rating_drop_alerts(spark: SparkSession, data_dir: str, drop: str = "0.3") -> DataFrame:
    """Current restaurants whose rating fell by at least ``drop``."""
    return reports.rating_drop_alerts(current_restaurants(spark, data_dir), drop)


def cuisine_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced items by cuisine and district with subtotals and a grand total."""
    return reports.cuisine_area_rollup(current_overview(spark, data_dir))


def price_quantiles_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile price per cuisine."""
    return reports.price_quantiles_by_cuisine(current_overview(spark, data_dir))


def approx_price_quantiles_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per cuisine."""
    return reports.approx_price_quantiles_by_cuisine(current_overview(spark, data_dir))


def price_dispersion_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: price minimum, maximum and standard deviation."""
    return reports.price_dispersion_by_restaurant(current_menu(spark, data_dir))


def weighted_ratings_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted mean current rating per cuisine."""
    return reports.weighted_ratings_by_cuisine(current_restaurants(spark, data_dir))


def cuisine_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cuisine's share of the current restaurants of its district."""
    return reports.cuisine_share_by_area(current_restaurants(spark, data_dir))


def unpriced_item_share_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine: share of current items without a price."""
    return reports.unpriced_item_share_by_cuisine(current_overview(spark, data_dir))


def price_change_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine: items raised, lowered or kept at their latest version, mean change."""
    return reports.price_change_by_cuisine(current_overview(spark, data_dir))


def dish_prices_across_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market price of each dish name across restaurants."""
    return dishes.dish_prices_across_restaurants(current_menu(spark, data_dir))


def frequent_dish_names(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k dish names listed by the most restaurants."""
    return dishes.frequent_dish_names(current_menu(spark, data_dir), k)


def chain_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several current restaurants: likely chains."""
    return dishes.chain_restaurants(current_restaurants(spark, data_dir))


# --- the crawl's pages ----------------------------------------------------------

def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def menu_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_pages")


def crawl_load_time(pages: DataFrame) -> str:
    """Default load time of a crawl's batch: its latest fetch time as history text.

    One global aggregate; only a single timestamp reaches the driver.
    """
    latest = pages.agg(F.max("fetched_at").alias("t")).first()["t"]
    if latest is None:
        raise ValueError("the crawl has no fetched pages")
    return latest.strftime("%Y-%m-%d %H:%M:%S.%f")


def accepted_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages whose cards are ingested."""
    return pages.accepted_listing_pages(listing_pages(spark, data_dir)).select(
        "fetch_id", "location", "page")


def menu_pages_for_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu pages to extract: 200 answers for restaurants the crawl lists."""
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(listing_pages(spark, data_dir)))
    return pages.menu_pages_for(menu_pages(spark, data_dir), ids).select("fetch_id", "restaurant_id")


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic extraction over both page tables with the site's two record layouts.

    One row per matched element: the page table, page id, position and the
    fields read, as a map from field name to text.
    """
    def as_map(df: DataFrame, table: str, spec) -> DataFrame:
        fields = [f.name for f in spec.fields]
        return df.select(F.lit(table).alias("page_table"), "fetch_id", "position",
                         F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f))])
                         .alias("fields"))
    cards = extract.extract_records(pages.ok_pages(listing_pages(spark, data_dir)),
                                    extract.LISTING_CARD)
    entries = extract.extract_records(pages.ok_pages(menu_pages(spark, data_dir)),
                                      extract.MENU_ENTRY)
    return (as_map(cards, "listing_pages", extract.LISTING_CARD)
            .unionByName(as_map(entries, "menu_pages", extract.MENU_ENTRY)))


def extract_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant card of the accepted listing pages, as text."""
    return ingest.listed_cards(listing_pages(spark, data_dir))


def extract_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every menu entry of the crawl's menu pages for listed restaurants, as text."""
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(listing_pages(spark, data_dir)))
    records = extract.extract_menu_items(pages.ok_pages(menu_pages(spark, data_dir)))
    return records.join(ids, "restaurant_id", "left_semi").select(
        "fetch_id", "position", "restaurant_id", "menu_item_name", "menu_item_desc",
        "menu_item_price")


def menu_fetch_list(spark: SparkSession, data_dir: str,
                    base: str = "https://tables.example.org/en/place/") -> DataFrame:
    """The menu page address of each restaurant the crawl lists."""
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(listing_pages(spark, data_dir)))
    return pages.menu_fetch_list(ids, base)


def ingest_restaurants(spark: SparkSession, data_dir: str, loaded_at: str | None = None) -> DataFrame:
    """The crawl's restaurant batch: valid, deduplicated cards stamped with ``loaded_at``."""
    lp = listing_pages(spark, data_dir)
    loaded_at = loaded_at or crawl_load_time(lp)
    return ingest.restaurant_batch(ingest.restaurant_records(lp), loaded_at)


def ingest_menus(spark: SparkSession, data_dir: str, loaded_at: str | None = None) -> DataFrame:
    """The crawl's menu batch: valid, deduplicated entries stamped with ``loaded_at``."""
    lp, mp = listing_pages(spark, data_dir), menu_pages(spark, data_dir)
    loaded_at = loaded_at or crawl_load_time(mp)
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(lp))
    return ingest.menu_batch(ingest.menu_records(mp, ids), loaded_at)


def record_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted values longer than the history tables accept."""
    return ingest.record_length_violations(listing_pages(spark, data_dir),
                                           menu_pages(spark, data_dir))


# --- similarity, sketches, clustering and a model -----------------------------

def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of restaurants whose current menus list nearly the same dishes."""
    return similarity.similar_menus(current_menu(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids that are probably one place listed under several ids."""
    return similarity.duplicate_listing_groups(staging_restaurants(spark, data_dir))


def price_band_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four data-driven price bands per cuisine."""
    return clusters.price_band_clusters(current_overview(spark, data_dir))


def approx_distinct_dishes_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct dishes per cuisine."""
    return dishes.approx_distinct_dishes_by_cuisine(current_overview(spark, data_dir))


def approx_frequent_dish_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes that make up a large share of all current menu items."""
    return dishes.approx_frequent_dish_names(current_menu(spark, data_dir))


def cuisine_from_menu_model(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Predicted cuisine of held-out restaurants from their menus; saves the model
    to ``model_path`` when given."""
    return model.cuisine_from_menu_model(current_overview(spark, data_dir), model_path)


def estimate_missing_prices(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Estimated prices of current items without one, and of items held out to check the
    estimates. The model is saved to ``model_path``, or else to a new checkpoint folder."""
    path = model_path or f"{checkpoint_root(spark).rstrip('/')}/price-model-{uuid.uuid4().hex}"
    return price_model.estimate_missing_prices(current_menu(spark, data_dir), path)


def cuisine_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean priced-item price per cuisine at each menu load time."""
    return history.cuisine_price_trend(staging_menu(spark, data_dir),
                                       current_restaurants(spark, data_dir))


def restaurant_churn_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant run: restaurants listed, new, returned and dropped."""
    return history.restaurant_churn_by_run(staging_restaurants(spark, data_dir))


# --- comparisons and gaps --------------------------------------------------------

def price_position_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each restaurant is compared with others for the same dishes."""
    return comparisons.price_position_by_restaurant(current_menu(spark, data_dir))


def best_value_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the restaurants that no other one beats on both mean price and rating."""
    return comparisons.best_value_by_area(current_restaurants(spark, data_dir), current_menu(spark, data_dir))


def price_alerts_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose mean current price moved notably with the latest crawl."""
    return comparisons.price_alerts_by_restaurant(staging_menu(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and menu pages the crawl still lacks, with their latest attempt."""
    listing = listing_pages(spark, data_dir)
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(listing))
    return pages.pages_to_refetch(listing, menu_pages(spark, data_dir), pages.menu_fetch_list(ids))
