"""Writing jobs: appends land once, restarts are safe, incremental equals rebuild."""

import pytest
from pyspark.sql import functions as F

from menuscope.operators import ingest, versions
from menuscope.plans import jobs, refresh
from menuscope.sources.lake import Lake
from menuscope.sources.tables import read_table

from .compare import normalize_rows
from .conftest import data_dir

FOLDER = "sf0.001"
TR, TM = "2024-03-22 09:00:00.000000", "2024-03-22 09:05:00.000000"


def _lake(spark, root):
    lake = Lake(spark, root)
    for t in refresh.HISTORY_TABLES:
        lake.append_batch(read_table(spark, data_dir(FOLDER), t), t, "base")
    return lake


def _rows(df):
    return normalize_rows(df.collect())


def test_append_is_idempotent(spark, scratch):
    lake = _lake(spark, scratch + "/lake")
    before = lake.read("staging_restaurants").count()
    first = refresh.ingest_snapshot(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    again = refresh.ingest_snapshot(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    assert first == again
    appended = {r.table_name: r.rows_appended for r in first}
    assert lake.read("staging_restaurants").count() == before + appended["staging_restaurants"]
    batch = jobs.ingest_restaurants(spark, data_dir(FOLDER), TR)
    assert appended["staging_restaurants"] == batch.count()


def test_resume_after_stop_appends_each_row_once(spark, scratch):
    lake = _lake(spark, scratch + "/lake")
    run = refresh.crawl_run(TR, TM)
    r_recs, _ = refresh.extract_crawl(lake, data_dir(FOLDER), run)
    # Stop after the restaurant batch: only that append happened.
    lake.append_batch(ingest.restaurant_batch(r_recs, TR), "staging_restaurants", TR)
    refresh.resume_ingest(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    refresh.resume_ingest(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    history = lake.read("staging_menu").filter(F.col("uploaded_at") == TM)
    assert _rows(history) == _rows(jobs.ingest_menus(spark, data_dir(FOLDER), TM))


def test_incremental_equals_full_rebuild(spark, scratch):
    full = _lake(spark, scratch + "/full")
    refresh.refresh_all(spark, full.root, data_dir(FOLDER), TR, TM).collect()
    inc = _lake(spark, scratch + "/inc")
    refresh.build_marts(spark, inc.root).collect()
    refresh.incremental_build_marts(spark, inc.root, data_dir(FOLDER), TR, TM).collect()
    for name in refresh.MART_TABLES:
        a = refresh.read_mart(full, name)
        b = refresh.read_mart(inc, name).select(*a.columns)
        assert _rows(a) == _rows(b), name


def test_upsert_replaces_only_touched_buckets(spark, scratch):
    lake = _lake(spark, scratch + "/lake")
    refresh.build_marts(spark, lake.root).collect()
    before = {f for f in _files(lake.path("restaurants_current"))}
    refresh.ingest_snapshot(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    refresh.upsert_current_tables(spark, lake.root, TR, TM)
    after = {f for f in _files(lake.path("restaurants_current"))}
    touched = lake.touched_buckets("restaurants_current", jobs.ingest_restaurants(spark, data_dir(FOLDER), TR))
    untouched_before = {f for f in before if int(f.split("bucket=")[1].split("/")[0]) not in touched}
    assert untouched_before and untouched_before <= after


def test_bucket_count_survives_replacing(spark, scratch):
    lake = Lake(spark, scratch + "/lake")
    rows = spark.range(300).select(F.concat(F.lit("r"), "id").alias("restaurant_id"), F.col("id").alias("n"))
    lake.overwrite_by_restaurant(rows, "many", buckets=128)
    touched = lake.touched_buckets("many", rows.where("n < 20"))
    part = lake.read_by_restaurant("many", touched)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    lake.replace_buckets(part, "many", "run", touched)
    assert lake.bucket_count("many") == 128
    assert _rows(lake.read_by_restaurant("many")) == _rows(rows)


def test_large_bucket_gets_several_writers(spark, scratch):
    lake = Lake(spark, scratch + "/lake")
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 10 == 0, "food hall").otherwise(F.concat(F.lit("r"), "id")).alias("restaurant_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("item"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        lake.overwrite_by_restaurant(rows, "menu")
    finally:
        spark.conf.set(size, before)
    hall = lake.touched_buckets("menu", rows.where("restaurant_id = 'food hall'"))[0]
    assert len([f for f in _files(lake.path("menu")) if f"bucket={hall}/" in f]) > 1
    assert lake.read_by_restaurant("menu").count() == 200_000


@pytest.mark.parametrize("name", ["menu_current", "price_profile_by_cuisine"])
def test_single_report_table_is_stored(spark, scratch, name):
    stored = refresh.write_mart(spark, data_dir(FOLDER), scratch + "/one", name)
    assert _rows(refresh.read_mart(Lake(spark, scratch + "/one"), name)) == _rows(stored)
    assert _rows(stored) == _rows(getattr(jobs, name)(spark, data_dir(FOLDER)).select(*stored.columns))


def _files(path):
    import os
    out = []
    for dirpath, _, names in os.walk(path.removeprefix("file:")):
        out += [os.path.join(dirpath, n) for n in names if n.endswith(".parquet")]
    return out


def test_merge_equals_current_over_history_plus_batch(spark, scratch):
    lake = _lake(spark, scratch + "/lake")
    refresh.build_marts(spark, lake.root).collect()
    refresh.ingest_snapshot(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    rc, mc = refresh.merge_current_tables(spark, lake.root, TR, TM)
    assert _rows(rc) == _rows(versions.restaurants_current(lake.read("staging_restaurants")))
    assert _rows(mc.drop("uploaded_at_text")) == \
        _rows(versions.menu_current(lake.read("staging_menu")))


@pytest.mark.parametrize("prices", [("€3.00", "€5.00"), ("€5.00", None)])
def test_merge_menu_batch_with_a_dish_twice(spark, prices):
    from menuscope.schemas import STAGING_MENU
    old = [("r", "Dish", "x", "€4.00", "2024-01-01 08:00:00")]
    batch = [("r", "Dish", "x", p, "2024-01-02 08:00:00") for p in prices]
    history = spark.createDataFrame(old, STAGING_MENU)
    current = versions.menu_current(history, keep_load_text=True)
    merged = refresh.merge.merge_menu_current(current, spark.createDataFrame(batch, STAGING_MENU))
    want = versions.menu_current(spark.createDataFrame(old + batch, STAGING_MENU))
    assert _rows(merged.drop("uploaded_at_text")) == _rows(want)


def test_parse_error_report_is_written(spark, scratch):
    report = refresh.write_parse_error_report(spark, data_dir("odd"), scratch + "/reports")
    assert report.count() == jobs.staging_parse_errors(spark, data_dir("odd")).count()
