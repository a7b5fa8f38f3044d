"""Time series over the whole history: runs, validity intervals, change events.

A *run* is a distinct parsed load time. Tables with one row per run are small
(one row per crawl); joins against them are left to adaptive execution, which
broadcasts them after measuring their size and keeps a shuffle join otherwise.
Only single-row global aggregates are broadcast by hand. Every per-entity
computation is partitioned by the entity key, whose row count is bounded by
the number of runs it appears in.
Rows whose load time does not parse have no place in time and are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import exact_mean
from ..functions.parsing import parse_load_time
from ..schemas import MENU_ITEM_KEY, RESTAURANT_KEY
from .cleaning import clean_menu, clean_restaurants, typed_menu_with_text, typed_restaurants_with_text
from .versions import restaurant_versions, restaurants_current


def _null_safe_differs(a: list[str], b: list[str]) -> Column:
    cond = F.lit(False)
    for x, y in zip(a, b):
        cond = cond | ~F.col(x).eqNullSafe(F.col(y))
    return cond


def load_times(typed: DataFrame) -> DataFrame:
    """The runs of a typed history: one row per distinct load time, numbered from 1,
    with the previous run's load time and the number of later runs.

    Holds one row per crawl, so the numbering window runs in one task.
    """
    runs = typed.select("uploaded_at").filter(F.col("uploaded_at").isNotNull()).distinct()
    w = Window.orderBy("uploaded_at")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    run_no = F.row_number().over(w).cast("bigint")
    return runs.select("uploaded_at", run_no.alias("run_no"),
                       F.lag("uploaded_at").over(w).alias("prev_run_at"),
                       (F.count("*").over(everything) - run_no).alias("runs_after"))


def item_prices(staging_menu: DataFrame) -> DataFrame:
    """An item's price at each of its load times: the greatest parsed price among
    its rows then, NULL when all are NULL. One row per item and load time.

    It is the first row of its load time in the item's order, so that windows
    per item which follow need neither another shuffle nor another sort.
    """
    typed = clean_menu(staging_menu).filter(F.col("uploaded_at").isNotNull())
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy("uploaded_at", F.col("menu_item_price").desc_nulls_last())
    before = typed.withColumn("_before", F.lag("uploaded_at").over(w))
    return before.filter(~F.col("uploaded_at").eqNullSafe(F.col("_before"))).drop("_before")


# --- validity intervals and point-in-time views -----------------------------

def menu_history_scd2(staging_menu: DataFrame) -> DataFrame:
    """Validity intervals of each item's distinct prices across its load times."""
    prices = item_prices(staging_menu)
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy("uploaded_at")
    starts = (prices.withColumn("_prev", F.lag("menu_item_price").over(w))
              .withColumn("_n", F.row_number().over(w))
              .filter((F.col("_n") == 1) | ~F.col("menu_item_price").eqNullSafe(F.col("_prev"))))
    return starts.select(
        *MENU_ITEM_KEY, "menu_item_price", F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


RESTAURANT_STATE = ["restaurant_name", "restaurant_area", "restaurant_cuisine", "rating", "reviews"]


def restaurant_history_scd2(staging_restaurants: DataFrame) -> DataFrame:
    """Validity intervals of each restaurant's distinct states (name, area,
    cuisine, rating, reviews), taken over its versions oldest first."""
    typed = typed_restaurants_with_text(staging_restaurants.distinct())
    typed = typed.filter(F.col("uploaded_at").isNotNull())
    # Exactly the reverse of restaurant_order(): oldest version first.
    oldest_first = [F.col(c).asc_nulls_first() for c in
                    ["uploaded_at", "restaurant_name", "restaurant_area", "restaurant_cuisine",
                     "rating", "reviews", "rating_text", "reviews_text", "uploaded_at_text"]]
    w = Window.partitionBy(*RESTAURANT_KEY).orderBy(*oldest_first)
    prev = [F.lag(c).over(w).alias("_prev_" + c) for c in RESTAURANT_STATE]
    flagged = typed.select("*", *prev, F.row_number().over(w).alias("_n"))
    starts = flagged.filter((F.col("_n") == 1) | _null_safe_differs(
        RESTAURANT_STATE, ["_prev_" + c for c in RESTAURANT_STATE]))
    return starts.select(
        *RESTAURANT_KEY, *RESTAURANT_STATE, F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _as_of(intervals: DataFrame, at: dt.datetime) -> DataFrame:
    t = F.lit(at).cast("timestamp_ntz")
    return intervals.filter((F.col("valid_from") <= t)
                            & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def restaurants_as_of(staging_restaurants: DataFrame, at: dt.datetime) -> DataFrame:
    """Every restaurant's state as it stood at ``at``; unlisted ones keep their last state."""
    return _as_of(restaurant_history_scd2(staging_restaurants), at).select(
        *RESTAURANT_KEY, *RESTAURANT_STATE, "valid_from")


def menu_prices_as_of(staging_menu: DataFrame, at: dt.datetime) -> DataFrame:
    """Every menu item's price as it stood at ``at`` (NULL if unpriced then)."""
    return _as_of(menu_history_scd2(staging_menu), at).select(
        *MENU_ITEM_KEY, "menu_item_price", "valid_from")


# --- change events ------------------------------------------------------------

def price_change_events(staging_menu: DataFrame) -> DataFrame:
    """Every change of an item's price between two of its consecutive load times."""
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy("uploaded_at")
    pairs = item_prices(staging_menu).select(
        *MENU_ITEM_KEY,
        F.lag("uploaded_at").over(w).alias("from_uploaded_at"),
        F.col("uploaded_at").alias("to_uploaded_at"),
        F.lag("menu_item_price").over(w).alias("old_price"),
        F.col("menu_item_price").alias("new_price"))
    return (pairs.filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                         & (F.col("old_price") != F.col("new_price")))
            .withColumn("price_change",
                        (F.col("new_price") - F.col("old_price")).cast("decimal(18,4)")))


def rating_change_events(staging_restaurants: DataFrame) -> DataFrame:
    """Every change of a restaurant's rating between two consecutive versions."""
    v = restaurant_versions(staging_restaurants)
    return (v.filter(F.col("rating").isNotNull() & F.col("prev_rating").isNotNull()
                     & (F.col("rating") != F.col("prev_rating")))
            .select("restaurant_id",
                    F.col("prev_uploaded_at").alias("from_uploaded_at"),
                    F.col("uploaded_at").alias("to_uploaded_at"),
                    F.col("prev_rating").alias("old_rating"),
                    F.col("rating").alias("new_rating"),
                    "rating_change"))


# --- latest run ------------------------------------------------------------------

def restaurants_in_latest_run(staging_restaurants: DataFrame) -> DataFrame:
    """Restaurants with a row at the greatest load time of the history, typed.

    Several distinct rows of one restaurant at that time resolve as in
    ``restaurants_current``.
    """
    at = staging_restaurants.withColumn("_at", parse_load_time("uploaded_at"))
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    latest = F.broadcast(at.agg(F.max("_at").alias("_latest")))
    rows = at.join(latest, at["_at"] == latest["_latest"], "inner") \
        .select(*staging_restaurants.columns)
    return restaurants_current(rows).select(
        "restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
        "rating", "reviews", "uploaded_at")


def restaurants_missing_from_latest_run(staging_restaurants: DataFrame) -> DataFrame:
    """Current restaurants the latest run no longer listed, with the runs they missed."""
    runs = load_times(clean_restaurants(staging_restaurants))
    current = restaurants_current(staging_restaurants)
    return (current.join(runs, "uploaded_at", "inner")
            .filter(F.col("runs_after") > 0)
            .select("restaurant_id", "restaurant_name", "restaurant_cuisine",
                    F.col("uploaded_at").alias("last_seen"),
                    F.col("runs_after").alias("runs_missed")))


# --- run summaries ---------------------------------------------------------------

def restaurant_run_summary(staging_restaurants: DataFrame) -> DataFrame:
    """Per run: restaurants seen, newly seen, rated, and their mean rating.

    A restaurant with several rows in one run counts once, with the row that
    comes first in version order; picked with ``max`` over a struct, which
    aggregates partially before the shuffle.
    """
    typed = typed_restaurants_with_text(staging_restaurants).filter(F.col("uploaded_at").isNotNull())
    order_cols = ["restaurant_name", "restaurant_area", "restaurant_cuisine", "rating",
                  "reviews", "rating_text", "reviews_text", "uploaded_at_text"]
    per_run = (typed.groupBy("restaurant_id", "uploaded_at")
               .agg(F.max(F.struct(*order_cols)).alias("_best")))
    w = Window.partitionBy("restaurant_id")
    per_run = per_run.withColumn("_first", F.min("uploaded_at").over(w))
    rating = F.col("_best.rating")
    return (per_run.groupBy("uploaded_at")
            .agg(F.count("*").alias("restaurants"),
                 F.count_if(F.col("uploaded_at") == F.col("_first")).alias("new_restaurants"),
                 F.count(rating).alias("rated_restaurants"),
                 exact_mean(rating, 2).cast("decimal(18,2)").alias("average_rating")))


def menu_run_summary(staging_menu: DataFrame) -> DataFrame:
    """Per run: restaurants with a menu, items, priced items, new items, distinct rows.

    One pass over each item's rows, oldest first, marks those that begin the item,
    a load time or a different row; the marks are then counted per run.
    """
    typed = typed_menu_with_text(staging_menu).filter(F.col("uploaded_at").isNotNull())
    w = Window.partitionBy(*MENU_ITEM_KEY).orderBy(
        "uploaded_at", F.col("menu_item_price").desc_nulls_last(), "price_text", "uploaded_at_text")
    before = typed.withColumns({f"_{c}": F.lag(c).over(w) for c in ["uploaded_at", "price_text", "uploaded_at_text"]})
    first = F.col("_uploaded_at").isNull()
    new_time = ~F.col("uploaded_at").eqNullSafe(F.col("_uploaded_at"))
    new_row = _null_safe_differs(["uploaded_at_text", "price_text"], ["_uploaded_at_text", "_price_text"])
    counted = (before.groupBy("uploaded_at", "restaurant_id")
               .agg(F.count_if(new_time).alias("items"),
                    F.count_if(new_time & F.col("menu_item_price").isNotNull()).alias("priced_items"),
                    F.count_if(first).alias("new_items"), F.count_if(new_row).alias("distinct_rows")))
    return counted.groupBy("uploaded_at").agg(
        F.count("restaurant_id").alias("restaurants"),
        *[F.sum(c).alias(c) for c in ["items", "priced_items", "new_items", "distinct_rows"]])


def menu_changes_between_runs(staging_menu: DataFrame) -> DataFrame:
    """Per restaurant and pair of its consecutive menu load times: items added,
    removed, repriced and unchanged.

    Each item's previous load time comes from a window per item. Items are then
    counted per restaurant, load time and previous load time, and only these
    counts are compared with the restaurant's own load times: the items that
    stayed are those whose previous load time is the restaurant's.
    """
    iw = Window.partitionBy(*MENU_ITEM_KEY).orderBy("uploaded_at")
    items = item_prices(staging_menu).filter(F.col("restaurant_id").isNotNull()).select(
        "*", F.lag("uploaded_at").over(iw).alias("_before"), F.lag("menu_item_price").over(iw).alias("_price_before"))
    # NULL prices compare as NULL, which count_if leaves out.
    groups = (items.groupBy("restaurant_id", "uploaded_at", "_before")
              .agg(F.count("*").alias("n"), F.count_if(F.col("menu_item_price") != F.col("_price_before")).alias("repriced")))
    # No item was seen between two load times of its restaurant, so those that
    # stayed, if any, are the group with the latest previous load time.
    runs = (groups.groupBy("restaurant_id", "uploaded_at")
            .agg(F.sum("n").alias("n"), F.max(F.struct("_before", "n", "repriced")).alias("_last")))
    rw = Window.partitionBy("restaurant_id").orderBy("uploaded_at")
    pairs = runs.select("*", F.lag("uploaded_at").over(rw).alias("from_uploaded_at"), F.lag("n").over(rw).alias("_n_before")) \
        .filter(F.col("from_uploaded_at").isNotNull())
    stayed = F.col("_last._before").eqNullSafe(F.col("from_uploaded_at"))
    pairs = pairs.withColumns({"_kept": F.when(stayed, F.col("_last.n")).otherwise(0),
                               "_repriced": F.when(stayed, F.col("_last.repriced")).otherwise(0)})
    return pairs.select(
        "restaurant_id", "from_uploaded_at", F.col("uploaded_at").alias("to_uploaded_at"),
        (F.col("n") - F.col("_kept")).alias("items_added"),
        (F.col("_n_before") - F.col("_kept")).alias("items_removed"),
        F.col("_repriced").alias("items_repriced"),
        (F.col("_kept") - F.col("_repriced")).alias("items_unchanged"))


def price_index_by_run(staging_menu: DataFrame) -> DataFrame:
    """Chained price index over the menu load times.

    For each load time, the items priced both then and at the previous load
    time of the whole table give ratio = sum of prices now / sum then; the
    index multiplies the ratios, keeping its value where no item matched.
    """
    prices = item_prices(staging_menu)
    runs = load_times(prices)
    iw = Window.partitionBy(*MENU_ITEM_KEY).orderBy("uploaded_at")
    items = prices.select("*", F.lag("uploaded_at").over(iw).alias("_i_prev"),
                          F.lag("menu_item_price").over(iw).alias("_p_prev"))
    matched = (items.join(runs, "uploaded_at", "inner")
               .filter((F.col("_i_prev") == F.col("prev_run_at"))
                       & F.col("menu_item_price").isNotNull() & F.col("_p_prev").isNotNull())
               .groupBy("uploaded_at")
               .agg(F.count("*").alias("matched_items"),
                    F.sum("menu_item_price").alias("_now"), F.sum("_p_prev").alias("_then")))
    w = Window.orderBy("uploaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratio = F.when(F.col("_then") != 0,
                   F.col("_now").cast("double") / F.col("_then").cast("double"))
    return (runs.join(matched, "uploaded_at", "left")
            .select("uploaded_at",
                    F.coalesce("matched_items", F.lit(0)).cast("bigint").alias("matched_items"),
                    ratio.alias("ratio"))
            .withColumn("price_index",
                        F.product(F.coalesce("ratio", F.lit(1.0))).over(w).cast("double")))


# --- lifetimes ---------------------------------------------------------------------

def menu_item_lifetimes(staging_menu: DataFrame) -> DataFrame:
    """First and last load time, number of load times and price range of each item."""
    return (clean_menu(staging_menu).groupBy(*MENU_ITEM_KEY)
            .agg(F.min("uploaded_at").alias("first_seen"), F.max("uploaded_at").alias("last_seen"),
                 F.count_distinct("uploaded_at").alias("observations"),
                 F.min("menu_item_price").alias("min_price"),
                 F.max("menu_item_price").alias("max_price")))


def restaurant_lifetimes(staging_restaurants: DataFrame) -> DataFrame:
    """First and last run, runs seen, runs spanned and rating range of each restaurant.

    A restaurant without any parsed load time has no first or last run.
    """
    typed = clean_restaurants(staging_restaurants)
    life = (typed.groupBy("restaurant_id")
            .agg(F.min("uploaded_at").alias("first_seen"), F.max("uploaded_at").alias("last_seen"),
                 F.count_distinct("uploaded_at").alias("runs_seen"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))
    runs = load_times(typed.filter(F.col("uploaded_at").isNotNull())).select("uploaded_at", "run_no")
    first = runs.select(F.col("uploaded_at").alias("first_seen"), F.col("run_no").alias("_first_no"))
    last = runs.select(F.col("uploaded_at").alias("last_seen"), F.col("run_no").alias("_last_no"))
    return (life.join(first, "first_seen", "left").join(last, "last_seen", "left")
            .select("restaurant_id", "first_seen", "last_seen", "runs_seen",
                    (F.col("_last_no") - F.col("_first_no") + 1).alias("runs_span"),
                    "min_rating", "max_rating"))


def review_velocity(staging_restaurants: DataFrame) -> DataFrame:
    """Reviews gained per day between each restaurant's two latest versions."""
    v = restaurant_versions(staging_restaurants)
    latest = v.filter((F.col("version_rank") == 1) & F.col("review_change").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("prev_uploaded_at"), F.col("uploaded_at"))
    days = (micros.cast("double") / F.lit(86_400_000_000.0))
    return latest.select(
        "restaurant_id", "review_change", days.alias("days"),
        F.when(days != 0, F.col("review_change").cast("double") / days).alias("reviews_per_day"))


def cuisine_price_trend(staging_menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per menu load time and cuisine: priced items, restaurants and exact mean price.

    An item's price at a load time is as in ``item_prices``; its cuisine is its
    restaurant's current cuisine, so a relabelled restaurant moves its whole
    past with it and the series stay comparable. Items of restaurants without
    a restaurant row are left out.
    """
    prices = item_prices(staging_menu).filter(F.col("menu_item_price").isNotNull())
    cuisines = restaurants.select("restaurant_id", "restaurant_cuisine")
    return (prices.join(cuisines, "restaurant_id", "inner")
            .groupBy("uploaded_at", "restaurant_cuisine")
            .agg(F.count("*").alias("items"),
                 F.count_distinct("restaurant_id").alias("restaurants"),
                 exact_mean("menu_item_price", 2).cast("decimal(18,2)").alias("average_price")))


def restaurant_churn_by_run(staging_restaurants: DataFrame) -> DataFrame:
    """Per restaurant run: restaurants listed, newly listed, back after missing
    at least one run, and dropped (listed in the run before but not in this one).

    Works on one row per restaurant and run; each restaurant's own previous and
    next run (a window per restaurant, bounded by the number of runs) says
    whether it continued, returned or dropped out, so no run is compared with
    another run's full list.
    """
    typed = clean_restaurants(staging_restaurants).filter(F.col("uploaded_at").isNotNull())
    runs = load_times(typed.filter(F.col("uploaded_at").isNotNull())).select("uploaded_at", "run_no", "runs_after")
    seen = typed.select("restaurant_id", "uploaded_at").distinct().join(runs, "uploaded_at")
    w = Window.partitionBy("restaurant_id").orderBy("run_no")
    seen = seen.select("restaurant_id", "run_no", "runs_after",
                       F.lag("run_no").over(w).alias("_prev"), F.lead("run_no").over(w).alias("_next"))
    present = seen.select(
        "run_no", F.lit(1).alias("listed"),
        F.col("_prev").isNull().cast("int").alias("new_restaurants"),
        (F.col("_prev") < F.col("run_no") - 1).cast("int").alias("returned"),
        F.lit(0).alias("dropped"))
    gone = seen.filter((F.col("runs_after") > 0)
                       & (F.col("_next").isNull() | (F.col("_next") > F.col("run_no") + 1))).select(
        (F.col("run_no") + 1).alias("run_no"), F.lit(0).alias("listed"),
        F.lit(0).alias("new_restaurants"), F.lit(0).alias("returned"), F.lit(1).alias("dropped"))
    counts = (present.unionByName(gone).groupBy("run_no")
              .agg(*[F.sum(c).cast("bigint").alias(c)
                     for c in ["listed", "new_restaurants", "returned", "dropped"]]))
    return runs.join(counts, "run_no", "left").select(
        "uploaded_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ["listed", "new_restaurants", "returned", "dropped"]])
