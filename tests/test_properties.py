"""Randomised histories: the Spark jobs agree with the DuckDB statements, and
results do not depend on row order or partitioning. All rows are made up."""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from menuscope.operators import duckdb_sql, history, marts, quality, versions
from menuscope.schemas import STAGING_MENU, STAGING_RESTAURANTS

from .compare import normalize_rows

TIMES = ["2024-01-01 08:00:00", "2024-01-02 08:00:00", "2024-01-02 08:00:00.000000",
         "2024-01-03 08:00:00.5", "not a time"]
PRICES = [None, "€7.50", "7,50 €", "€8", "€8.00", "€10.005", "€13", "€13.01", "from €5", "", "€1,234"]
RATINGS = [None, "5.5/6", "4/6", "New", "5,2/6", "6/6", " 3.0/6"]
REVIEWS = [None, "20 reviews", "1 review", "1,455 reviews", "0 reviews", "7 reviews"]

menu_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "z"]), st.sampled_from(["Soup", "Soup ", "Pie"]),
                               st.sampled_from([None, "", "hot", "cold"]), st.sampled_from(PRICES),
                               st.sampled_from(TIMES)), min_size=1, max_size=25)
restaurant_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["Alba", "Bruno"]),
                                     st.sampled_from(["Mitte", "Pankow"]),
                                     st.sampled_from(["Thai", "Thai ", "Greek"]), st.sampled_from(RATINGS),
                                     st.sampled_from(REVIEWS), st.sampled_from(TIMES)),
                           min_size=1, max_size=20)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _duck(sql, restaurants, menu):
    con = duckdb.connect()
    con.register("r_df", pd.DataFrame(restaurants, columns=STAGING_RESTAURANTS.fieldNames(), dtype=object))
    con.register("m_df", pd.DataFrame(menu, columns=STAGING_MENU.fieldNames(), dtype=object))
    con.execute("CREATE VIEW staging_restaurants AS SELECT * FROM r_df")
    con.execute("CREATE VIEW staging_menu AS SELECT * FROM m_df")
    return con.execute(sql).fetchall()


@SETTINGS
@given(menu=menu_rows, restaurants=restaurant_rows)
def test_marts_agree_with_sql(spark, menu, restaurants):
    m = spark.createDataFrame(menu, STAGING_MENU)
    r = spark.createDataFrame(restaurants, STAGING_RESTAURANTS)
    rc, mc = versions.restaurants_current(r), versions.menu_current(m)
    ov = marts.overview(rc, mc)
    checks = {
        "MENU_CURRENT_SQL": mc, "RESTAURANTS_CURRENT_SQL": rc, "OVERVIEW_SQL": ov,
        "MENU_VERSIONS_SQL": versions.menu_versions(m),
        "PRICE_PROFILE_BY_CUISINE_SQL": marts.price_profile_by_cuisine(ov),
        "MENU_SIZE_BY_CUISINE_SQL": marts.menu_size_by_cuisine(rc, mc),
        "RATINGS_BY_CUISINE_SQL": marts.ratings_by_cuisine(rc),
        "PRICE_BY_RESTAURANT_SQL": marts.price_by_restaurant(mc),
    }
    for name, df in checks.items():
        want = _duck(getattr(duckdb_sql, name), restaurants, menu)
        assert normalize_rows(df.collect()) == normalize_rows(want), name


@SETTINGS
@given(menu=menu_rows, seed=st.integers(0, 1000))
def test_order_and_partitioning_do_not_matter(spark, menu, seed):
    base = versions.menu_current(spark.createDataFrame(menu, STAGING_MENU))
    shuffled = spark.createDataFrame(list(reversed(menu)) + menu[:3], STAGING_MENU) \
        .repartition(3, "uploaded_at")
    # Repeating rows must change nothing either.
    other = versions.menu_current(shuffled.orderBy((shuffled["menu_item_name"]).desc()))
    assert normalize_rows(base.collect()) == normalize_rows(other.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(menu=menu_rows, restaurants=restaurant_rows)
def test_history_queries_agree_with_sql(spark, menu, restaurants):
    m = spark.createDataFrame(menu, STAGING_MENU)
    r = spark.createDataFrame(restaurants, STAGING_RESTAURANTS)
    checks = {
        "PRICE_CHANGE_EVENTS_SQL": history.price_change_events(m),
        "MENU_HISTORY_SCD2_SQL": history.menu_history_scd2(m),
        "MENU_CHANGES_BETWEEN_RUNS_SQL": history.menu_changes_between_runs(m),
        "MENU_RUN_SUMMARY_SQL": history.menu_run_summary(m),
        "PRICE_INDEX_BY_RUN_SQL": history.price_index_by_run(m),
        "MENU_ITEM_LIFETIMES_SQL": history.menu_item_lifetimes(m),
        "RESTAURANT_VERSIONS_SQL": versions.restaurant_versions(r),
        "RATING_CHANGE_EVENTS_SQL": history.rating_change_events(r),
        "RESTAURANT_HISTORY_SCD2_SQL": history.restaurant_history_scd2(r),
        "RESTAURANT_RUN_SUMMARY_SQL": history.restaurant_run_summary(r),
        "RESTAURANT_LIFETIMES_SQL": history.restaurant_lifetimes(r),
        "RESTAURANT_CHURN_BY_RUN_SQL": history.restaurant_churn_by_run(r),
        "RESTAURANTS_MISSING_FROM_LATEST_RUN_SQL": history.restaurants_missing_from_latest_run(r),
        "RESTAURANTS_IN_LATEST_RUN_SQL": history.restaurants_in_latest_run(r),
        "STAGING_PARSE_ERRORS_SQL": quality.staging_parse_errors(r, m),
        "DATA_QUALITY_REPORT_SQL": quality.data_quality_report(r, m),
    }
    for name, df in checks.items():
        want = _duck(getattr(duckdb_sql, name), restaurants, menu)
        assert normalize_rows(df.collect()) == normalize_rows(want), name


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(menu=menu_rows, restaurants=restaurant_rows)
def test_reports_agree_with_sql(spark, menu, restaurants):
    from menuscope.operators import dishes, reports, similarity
    m = spark.createDataFrame(menu, STAGING_MENU)
    r = spark.createDataFrame(restaurants, STAGING_RESTAURANTS)
    rc, mc = versions.restaurants_current(r), versions.menu_current(m)
    ov = marts.overview(rc, mc)
    checks = {
        "ITEMS_PER_RESTAURANT_SQL": marts.items_per_restaurant(rc, mc),
        "PRICE_PROFILE_BY_AREA_SQL": marts.price_profile_by_area(ov),
        "RATINGS_BY_AREA_SQL": marts.ratings_by_area(rc),
        "PRICE_BANDS_BY_RESTAURANT_SQL": reports.price_bands_by_restaurant(mc),
        "MENU_ITEM_PRICE_BANDS_SQL": reports.menu_item_price_bands(mc),
        "TOP_PRICE_INCREASES_SQL": reports.top_price_increases(mc),
        "TOP_RATED_BY_CUISINE_SQL": reports.top_rated_by_cuisine(rc),
        "RATING_DROP_ALERTS_SQL": reports.rating_drop_alerts(rc),
        "CUISINE_AREA_ROLLUP_SQL": reports.cuisine_area_rollup(ov),
        "PRICE_QUANTILES_BY_CUISINE_SQL": reports.price_quantiles_by_cuisine(ov),
        "PRICE_DISPERSION_BY_RESTAURANT_SQL": reports.price_dispersion_by_restaurant(mc),
        "WEIGHTED_RATINGS_BY_CUISINE_SQL": reports.weighted_ratings_by_cuisine(rc),
        "CUISINE_SHARE_BY_AREA_SQL": reports.cuisine_share_by_area(rc),
        "UNPRICED_ITEM_SHARE_BY_CUISINE_SQL": reports.unpriced_item_share_by_cuisine(ov),
        "PRICE_CHANGE_BY_CUISINE_SQL": reports.price_change_by_cuisine(ov),
        "DISH_PRICES_ACROSS_RESTAURANTS_SQL": dishes.dish_prices_across_restaurants(mc),
        "FREQUENT_DISH_NAMES_SQL": dishes.frequent_dish_names(mc),
        "CHAIN_RESTAURANTS_SQL": dishes.chain_restaurants(rc),
        "DUPLICATE_LISTING_GROUPS_SQL": similarity.duplicate_listing_groups(r),
        "ORPHAN_MENU_ITEMS_SQL": quality.orphan_menu_items(m, r, mc),
        "RESTAURANTS_WITHOUT_MENU_SQL": quality.restaurants_without_menu(rc, m),
        "CUISINE_PRICE_TREND_SQL": history.cuisine_price_trend(m, rc),
    }
    for name, df in checks.items():
        want = _duck(getattr(duckdb_sql, name), restaurants, menu)
        assert normalize_rows(df.collect()) == normalize_rows(want), name
