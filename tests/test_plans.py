"""Physical plans: one shuffle by entity key, no join, no Python outside parsing."""

import pytest

from menuscope.plans import jobs

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, exchanges", [("restaurants_current", 1), ("menu_current", 1),
                                             ("restaurant_versions", 1), ("menu_versions", 1)])
def test_versions_shuffle_by_key_and_never_join(spark, name, exchanges):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    # One exchange by entity key; version lists drop repeated rows after it, without a table of rows seen.
    assert plan.count("Exchange hashpartitioning") == exchanges, plan
    assert "Join" not in plan
    assert "versions" not in name or "HashAggregate" not in plan


def test_current_tables_limit_before_the_shuffle(spark):
    plan = _plan(jobs.menu_current(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["overview", "price_profile_by_cuisine", "menu_changes_between_runs",
                                  "data_quality_report", "price_quantiles_by_cuisine"])
def test_no_python_in_sql_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.ratings_by_cuisine(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<restaurant_id:string,restaurant_name:string" in plan
    only_ids = jobs.staging_menu(spark, data_dir("sf0.01")).select("restaurant_id").distinct()
    assert "ReadSchema: struct<restaurant_id:string>" in _plan(only_ids)


def test_page_bodies_are_never_shuffled(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = jobs.extract_restaurants(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    # The scans come last in a plan's tree: bodies are parsed below every exchange that follows.
    assert "MapInArrow" in plan and "html" not in plan.split("MapInArrow")[0]


def test_menu_items_are_counted_before_they_are_joined(spark):
    plan = _plan(jobs.menu_size_by_cuisine(spark, data_dir("sf0.01")))
    assert "count(menu_item_name" in plan.split("Join", 1)[1]


def test_price_alerts_never_gather_a_restaurant_before_its_items_are_combined(spark):
    query = jobs.price_alerts_by_restaurant(spark, data_dir("sf0.001"))
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Join" not in plan
    assert plan.count("Exchange hashpartitioning(restaurant_id") == 2  # by item, then one partial sum per restaurant


@pytest.mark.parametrize("name", ["menu_run_summary", "menu_changes_between_runs", "menu_history_scd2"])
def test_menu_rows_are_shuffled_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    by_item = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "menu_item_name" in line]
    assert len(by_item) == 1 and "Join" not in plan, plan
    assert "menu_item_name" not in "".join(line for line in plan.splitlines() if "HashAggregate" in line)
