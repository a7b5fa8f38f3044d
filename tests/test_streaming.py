"""Streams that run until stopped, fed files in any order, end where the batch jobs are."""

from pyspark.sql import functions as F
from menuscope.plans import jobs
from menuscope.sources.tables import read_table
from menuscope.streaming import counts, current, state

from .compare import normalize_rows
from .conftest import data_dir

FOLDER = "odd"


def _feed(df, folder, parts):
    # Files land one after another; the split ignores load times on purpose.
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("append").parquet(folder)


def test_running_menu_stream_reaches_batch_result(spark, scratch):
    history = read_table(spark, data_dir(FOLDER), "staging_menu")
    src = scratch + "/incoming"
    _feed(history, src, 3)
    q = current.start_menu_current(spark, scratch + "/root", src, files_per_trigger=1,
                                   processing_time="1 second")
    try:
        q.processAllAvailable()
        # A repeated file changes nothing.
        _feed(history.limit(500), src, 1)
        q.processAllAvailable()
    finally:
        q.stop()
    want = jobs.menu_current(spark, data_dir(FOLDER))
    got = current.menu_current_table(spark, scratch + "/root")
    assert normalize_rows(got.select(*want.columns).collect()) == normalize_rows(want.collect())
    assert spark.read.parquet(f"{scratch}/root/{current.MENU_STATE}.parquet").count() == want.count()  # one row per item
    prices = current.price_by_restaurant_table(spark, scratch + "/root")
    assert normalize_rows(prices.collect()) == \
        normalize_rows(jobs.price_by_restaurant(spark, data_dir(FOLDER)).collect())


def test_a_large_bucket_is_shared_by_tasks(spark):
    # Nine of ten made-up rows are in bucket 3, as with one huge restaurant; each key has two rows.
    rows = spark.range(8000).select((F.col("id") % 4000).alias("key"), F.when(F.col("id") % 10 > 0, 3).otherwise(F.col("id") % 4000 % 8).cast("int").alias("bucket"))
    slices = {(r["bucket"], r["slice"]): r for r in state.dealt(rows, ["key"]).groupBy("bucket", "slice").agg(
        F.count("*").alias("rows"), F.count_distinct("key").alias("keys")).collect()}
    assert sum(r["rows"] for r in slices.values()) == 8000 and all(r["rows"] == 2 * r["keys"] for r in slices.values())
    assert len([b for b, _ in slices if b == 3]) > 1 and max(r["rows"] for r in slices.values()) < 8000 / 2
    assert len(state.dealt(rows, ["key"], slice_rows=100).select("bucket", "slice").distinct().collect()) > 40


def test_restart_after_a_stop_in_the_first_write(spark, scratch):
    import os
    history, root = read_table(spark, data_dir(FOLDER), "staging_restaurants"), scratch + "/root"
    for n in range(4):
        _feed(history.filter(F.pmod(F.xxhash64("restaurant_id", "uploaded_at"), F.lit(4)) == n), scratch + "/incoming", 1)
    os.makedirs(f"{root}/{current.RESTAURANT_STATE}.parquet/_temporary/0")  # what a stopped writer leaves
    got = current.run_restaurants_current(spark, root, scratch + "/incoming")
    want = jobs.restaurants_current(spark, data_dir(FOLDER))
    assert normalize_rows(got.select(*want.columns).collect()) == normalize_rows(want.collect())
    # Of four micro-batches, only the last still has its work stored.
    left = os.listdir(f"{root}/_work/stream_r")
    assert len(left) == 2 and len({name.rsplit("_e", 1)[1] for name in left}) == 1


def test_running_counts(spark, scratch):
    history = read_table(spark, data_dir(FOLDER), "staging_menu")
    src = scratch + "/incoming"
    _feed(history, src, 2)
    queries = counts.start_menu_run_counts(spark, scratch + "/root", src, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = counts.menu_run_counts_table(spark, scratch + "/root")
    want = jobs.menu_run_summary(spark, data_dir(FOLDER)).select("uploaded_at", "distinct_rows",
                                                                  "restaurants")
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
