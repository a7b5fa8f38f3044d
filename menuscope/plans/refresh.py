"""Jobs that write: ingesting a crawl, rebuilding and updating the report tables.

Every job takes the project root (a shared folder, see ``sources.lake``) and,
where it ingests, the folder holding the crawl's page tables and the batch
load times. Each is safe to restart with the same arguments after a stop at
any point: batches already appended are skipped, intermediate results already
written are reused, report tables are rewritten whole, and per-restaurant
tables are updated bucket by bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ingest, marts, merge, versions
from ..schemas import MENU_TEXT_COLUMNS, RESTAURANT_TEXT_COLUMNS, TABLE_SCHEMAS
from ..session import cut_lineage
from ..sources.lake import DEFAULT_BUCKETS, Lake, batch_id
from ..sources.tables import read_table

MART_TABLES = ["restaurants_current", "menu_current", "overview", "price_by_restaurant",
               "menu_size_by_cuisine", "price_profile_by_cuisine", "ratings_by_cuisine"]
HISTORY_TABLES = ["staging_restaurants", "staging_menu"]


def _counts(spark: SparkSession, rows: list[tuple[str, int]], second: str) -> DataFrame:
    return spark.createDataFrame(rows, f"table_name string, {second} bigint")


def _menu_view(menu_current: DataFrame) -> DataFrame:
    return menu_current.drop("uploaded_at_text")


# Marts kept per restaurant bucket (see ``Lake.overwrite_by_restaurant``): a
# restaurant's current row, items, overview rows and mean price share a bucket.
BUCKETED_MARTS = ["restaurants_current", "menu_current", "overview", "price_by_restaurant"]


def read_mart(lake: Lake, name: str) -> DataFrame:
    """A stored mart with its published columns (storage-only columns dropped)."""
    if name in BUCKETED_MARTS:
        return _menu_view(lake.read_by_restaurant(name))
    return lake.spark.read.parquet(lake.path(name))


def write_marts(lake: Lake, restaurants: DataFrame, menu: DataFrame,
                buckets: int = DEFAULT_BUCKETS) -> dict[str, DataFrame]:
    """Write the seven report tables in dependency order; each later one reads the
    stored earlier ones. ``menu_current`` is stored with ``uploaded_at_text``."""
    rc = lake.overwrite_by_restaurant(restaurants, "restaurants_current", buckets)
    mc = lake.overwrite_by_restaurant(menu, "menu_current", buckets)
    ov = lake.overwrite_by_restaurant(marts.overview(rc, _menu_view(mc)), "overview", buckets)
    return {
        "restaurants_current": rc, "menu_current": mc, "overview": ov,
        "price_by_restaurant": lake.overwrite_by_restaurant(marts.price_by_restaurant(mc),
                                                            "price_by_restaurant", buckets),
        "menu_size_by_cuisine": lake.overwrite(marts.menu_size_by_cuisine(rc, mc), "menu_size_by_cuisine"),
        "price_profile_by_cuisine": lake.overwrite(marts.price_profile_by_cuisine(ov),
                                                   "price_profile_by_cuisine"),
        "ratings_by_cuisine": lake.overwrite(marts.ratings_by_cuisine(rc), "ratings_by_cuisine"),
    }


def build_marts(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rebuild the seven report tables from the whole history under ``root``.

    The tables kept per restaurant get ``buckets`` hash buckets; later merges and
    incremental builds keep that number. Returns one row per table with its number of rows.
    """
    lake = Lake(spark, root)
    history_r, history_m = lake.read("staging_restaurants"), lake.read("staging_menu")
    written = write_marts(lake, versions.restaurants_current(history_r),
                          versions.menu_current(history_m, keep_load_text=True), buckets)
    return _counts(spark, [(n, written[n].count()) for n in MART_TABLES], "row_count")


def write_mart(spark: SparkSession, data_dir: str, out_root: str, name: str) -> DataFrame:
    """Build report table ``name`` from the history under ``data_dir``, store it
    under ``out_root`` (replacing it) and return the stored table."""
    restaurants = versions.restaurants_current(read_table(spark, data_dir, "staging_restaurants"))
    menu = versions.menu_current(read_table(spark, data_dir, "staging_menu"), keep_load_text=True)
    overview = marts.overview(restaurants, _menu_view(menu))
    built = {
        "restaurants_current": restaurants, "menu_current": menu, "overview": overview,
        "price_by_restaurant": marts.price_by_restaurant(menu),
        "menu_size_by_cuisine": marts.menu_size_by_cuisine(restaurants, menu),
        "price_profile_by_cuisine": marts.price_profile_by_cuisine(overview),
        "ratings_by_cuisine": marts.ratings_by_cuisine(restaurants),
    }[name]
    lake = Lake(spark, out_root)
    (lake.overwrite_by_restaurant if name in BUCKETED_MARTS else lake.overwrite)(built, name)
    return read_mart(lake, name)


def crawl_run(loaded_at_restaurants: str, loaded_at_menus: str) -> str:
    return batch_id("crawl", loaded_at_restaurants + loaded_at_menus)


def extract_crawl(lake: Lake, pages_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Parse the crawl's pages once into validated records, stored for reuse."""
    spark = lake.spark
    listing = read_table(spark, pages_dir, "listing_pages")
    menus = read_table(spark, pages_dir, "menu_pages")
    r_recs = lake.write_work(ingest.restaurant_records(listing), run, "restaurant_records")
    m_recs = lake.write_work(ingest.menu_records(menus, ingest.kept_restaurant_ids(r_recs)),
                             run, "menu_records")
    return r_recs, m_recs


def ingest_snapshot(spark: SparkSession, root: str, pages_dir: str,
                    loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Append the crawl's restaurant and menu batches to the history under ``root``.

    Invalid records go to ``quarantine_restaurants`` / ``quarantine_menu`` with
    their reason instead. Returns, per history table, the rows of its batch and
    the records set aside. Restartable: a batch already in a table is skipped.
    """
    lake = Lake(spark, root)
    run = crawl_run(loaded_at_restaurants, loaded_at_menus)
    r_recs, m_recs = extract_crawl(lake, pages_dir, run)
    plan = [("staging_restaurants", "quarantine_restaurants", "restaurant", r_recs,
             ingest.restaurant_batch, loaded_at_restaurants),
            ("staging_menu", "quarantine_menu", "menu", m_recs,
             ingest.menu_batch, loaded_at_menus)]
    rows = []
    for table, quarantine_table, source, recs, make_batch, loaded_at in plan:
        lake.append_batch(make_batch(recs, loaded_at), table, loaded_at)
        lake.append_batch(ingest.quarantined(recs, source), quarantine_table, loaded_at)
        lake.mark_done(run, table)
        rows.append((table, lake.batch_rows(table, loaded_at),
                     recs.filter(F.col("reason").isNotNull()).count()))
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint, "
                                       "rows_quarantined bigint")


def resume_ingest(spark: SparkSession, root: str, pages_dir: str,
                  loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Finish an ingest that may have stopped anywhere; each batch lands once.

    Returns, per history table, the rows its batch added over all attempts.
    """
    appended = ingest_snapshot(spark, root, pages_dir, loaded_at_restaurants, loaded_at_menus)
    return appended.select("table_name", "rows_appended")


def first_run(spark: SparkSession, root: str, pages_dir: str,
              loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Set up the project at ``root``: create both history tables, ingest the crawl and build all reports.

    At a place that already has them, this is the same as ``refresh_all``. If the
    ingest fails, no report is built. Returns the row count of each table.
    """
    lake = Lake(spark, root)
    for table in HISTORY_TABLES:
        if not lake.exists(table):
            lake.append_batch(spark.createDataFrame([], TABLE_SCHEMAS[table]), table, "created")
    return refresh_all(spark, root, pages_dir, loaded_at_restaurants, loaded_at_menus)


def refresh_all(spark: SparkSession, root: str, pages_dir: str,
                loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Ingest the crawl, then rebuild all seven report tables from the whole history.

    Returns the row count of the two history tables and the seven marts.
    """
    ingest_snapshot(spark, root, pages_dir, loaded_at_restaurants, loaded_at_menus)
    lake = Lake(spark, root)
    history = [(t, lake.read(t).count()) for t in HISTORY_TABLES]
    marts_built = build_marts(spark, root).collect()
    return _counts(spark, history + [(r.table_name, r.row_count) for r in marts_built],
                   "row_count")


def appended_batch(lake: Lake, table: str, loaded_at: str, columns: list[str]) -> DataFrame:
    """The rows that the batch loaded at ``loaded_at`` added to a history table."""
    return lake.spark.read.parquet(lake.batch_path(table, loaded_at)).select(*columns)


def upsert_current_tables(spark: SparkSession, root: str, loaded_at_restaurants: str,
                          loaded_at_menus: str) -> tuple[DataFrame, DataFrame]:
    """Merge the two committed batches into the stored current tables in place.

    Only the restaurant buckets the batches touch are read and replaced; the
    files of every other bucket are left as they are. Returns the updated
    tables (restaurants_current, menu_current with ``uploaded_at_text``).
    Restartable: each bucket's new contents are kept in the run's work folder,
    and merging a batch into rows that already hold it changes nothing.
    """
    lake = Lake(spark, root)
    run = crawl_run(loaded_at_restaurants, loaded_at_menus) + "_upsert"
    br = appended_batch(lake, "staging_restaurants", loaded_at_restaurants, RESTAURANT_TEXT_COLUMNS)
    bm = appended_batch(lake, "staging_menu", loaded_at_menus, MENU_TEXT_COLUMNS)
    for name, batch, merge_fn in [("restaurants_current", br, merge.merge_restaurants_current),
                                  ("menu_current", bm, merge.merge_menu_current)]:
        buckets = lake.touched_buckets(name, batch)
        old = lake.write_work(lake.read_by_restaurant(name, buckets), run, f"{name}_old")
        lake.replace_buckets(merge_fn(old, batch), name, run, buckets)
        lake.mark_done(run, name)
    return lake.read_by_restaurant("restaurants_current"), lake.read_by_restaurant("menu_current")


def incremental_build_marts(spark: SparkSession, root: str, pages_dir: str,
                            loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Append the crawl's batches and bring the seven marts up to date from them.

    Only what the batches touch is recomputed: the restaurant buckets holding
    their restaurants (current rows, items, overview rows and mean prices,
    replaced bucket by bucket) and the cuisines those restaurants belonged to
    before or after. The history is not read.
    """
    ingest_snapshot(spark, root, pages_dir, loaded_at_restaurants, loaded_at_menus)
    lake = Lake(spark, root)
    run = crawl_run(loaded_at_restaurants, loaded_at_menus) + "_marts"
    br = appended_batch(lake, "staging_restaurants", loaded_at_restaurants, RESTAURANT_TEXT_COLUMNS)
    bm = appended_batch(lake, "staging_menu", loaded_at_menus, MENU_TEXT_COLUMNS)
    if len({lake.bucket_count(name) for name in BUCKETED_MARTS}) > 1:
        raise ValueError("the tables kept per restaurant differ in their number of buckets; rebuild them together")
    buckets = lake.touched_buckets("restaurants_current",
                                   br.select("restaurant_id").unionByName(bm.select("restaurant_id")))

    # Stored before anything is replaced, so that a restart never reads a half-written table.
    old_small = {name: lake.stored_work(run, name + "_old") or lake.write_work(
        lake.spark.read.parquet(lake.path(name)), run, name + "_old")
        for name in MART_TABLES if name not in BUCKETED_MARTS}
    # The touched buckets before the update, kept for the cuisine recomputation.
    old_ov = lake.write_work(lake.read_by_restaurant("overview", buckets), run, "overview_old")
    old_rc = lake.write_work(lake.read_by_restaurant("restaurants_current", buckets),
                             run, "restaurants_current_old")
    old_mc = lake.write_work(lake.read_by_restaurant("menu_current", buckets),
                             run, "menu_current_old")

    rc = lake.write_work(merge.merge_restaurants_current(old_rc, br), run, "restaurants_current_new")
    mc = lake.write_work(merge.merge_menu_current(old_mc, bm), run, "menu_current_new")
    ov = lake.write_work(marts.overview(rc, _menu_view(mc)), run, "overview_new")
    pbr = marts.price_by_restaurant(mc)
    for name, df in [("restaurants_current", rc), ("menu_current", mc), ("overview", ov),
                     ("price_by_restaurant", pbr)]:
        lake.replace_buckets(df, name, run, buckets)

    cuisines = (old_ov.select("restaurant_cuisine")
                .unionByName(ov.select("restaurant_cuisine")).distinct())
    rated = (old_rc.select("restaurant_cuisine")
             .unionByName(rc.select("restaurant_cuisine")).distinct())
    full_ov = lake.read_by_restaurant("overview")
    full_rc = lake.read_by_restaurant("restaurants_current")

    def by_cuisine(name, build, source, keys):
        kept = old_small[name].join(keys, "restaurant_cuisine", "left_anti")
        fresh = build(source.join(keys, "restaurant_cuisine", "left_semi"))
        return lake.write_work(kept.unionByName(fresh), run, name + "_new")

    small = {
        "menu_size_by_cuisine": by_cuisine(
            "menu_size_by_cuisine", lambda listed: marts.menu_size_by_cuisine(listed, lake.read_by_restaurant("menu_current")),
            full_rc, cuisines),
        "price_profile_by_cuisine": by_cuisine("price_profile_by_cuisine",
                                               marts.price_profile_by_cuisine, full_ov, cuisines),
        "ratings_by_cuisine": by_cuisine("ratings_by_cuisine", marts.ratings_by_cuisine,
                                         full_rc, rated),
    }
    for name, df in small.items():
        lake.overwrite(df, name)
    counts = [(n, read_mart(lake, n).count()) for n in MART_TABLES]
    return _counts(spark, counts, "row_count")


def merge_current_tables(spark: SparkSession, root: str, loaded_at_restaurants: str,
                         loaded_at_menus: str) -> tuple[DataFrame, DataFrame]:
    """The current tables under ``root`` after merging the two committed batches in place."""
    return upsert_current_tables(spark, root, loaded_at_restaurants, loaded_at_menus)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the four summary reports under ``root`` as text files in reading order.

    ``published/NAME`` holds CSV files that give the rows by position when read in
    the order of their names. Returns report_name, position, entry, average and
    number of all rows.
    """
    lake, published = Lake(spark, root), []
    for name, (entry, average, number) in marts.REPORT_LAYOUT.items():
        rows = read_mart(lake, name).select(F.lit(name).alias("report_name"), F.col(entry).alias("entry"),
                                            F.col(average).cast("decimal(18,2)").alias("average"), F.col(number).alias("number"),
                                            F.col(marts.REPORT_ORDER[name][0].lstrip("-")).alias("first"))
        first = F.col("first").desc_nulls_last() if marts.REPORT_ORDER[name][0].startswith("-") else F.col("first").asc_nulls_last()
        placed = with_positions(rows, first, F.col("entry").asc_nulls_last()).select("report_name", "position", "entry", "average", "number")
        placed.repartitionByRange("position").sortWithinPartitions("position").write.mode("overwrite").option(
            "header", True).csv(f"{lake.root}/published/{name}")
        published.append(placed)
    return reduce(DataFrame.unionByName, published)


def with_positions(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` from 1 in the given order, without sorting them in one task.

    Ranges of the order are sorted side by side and stored; a row's position is
    its place in its range after the rows of all ranges before.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(ranges.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id() % (1 << 33) + 1}))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = stored.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return stored.join(starts, "part").withColumn("position", F.col("start") + F.col("place")).drop("part", "place", "start")


def export_to_database(spark: SparkSession, root: str, url: str,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the two history tables and the seven marts under ``root`` to the
    database at ``url``, replacing tables of the same names. Returns row counts."""
    from ..sources import jdbc
    lake = Lake(spark, root)
    rows = []
    for name in HISTORY_TABLES + MART_TABLES:
        df = lake.read(name) if name in HISTORY_TABLES else read_mart(lake, name)
        jdbc.write_table(df, url, name, properties=properties)
        rows.append((name, jdbc.count_rows(spark, url, name, None, properties)))
    return _counts(spark, rows, "row_count")


def append_crawl_to_database(spark: SparkSession, root: str, pages_dir: str, url: str, loaded_at_restaurants: str,
                             loaded_at_menus: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Append the crawl's two batches to the history tables kept in the database at ``url``.

    Each batch arrives as a whole or not at all; a batch that a stopped run has
    already added isn't added again. Invalid records are set aside under
    ``root``. Returns rows_before, rows_appended and rows_after, counted in the database.
    """
    from ..sources import jdbc
    lake = Lake(spark, root)
    run = crawl_run(loaded_at_restaurants, loaded_at_menus)
    r_recs, m_recs = extract_crawl(lake, pages_dir, run)
    rows = []
    for table, quarantine_table, source, recs, make_batch, loaded_at in [
            ("staging_restaurants", "quarantine_restaurants", "restaurant", r_recs, ingest.restaurant_batch, loaded_at_restaurants),
            ("staging_menu", "quarantine_menu", "menu", m_recs, ingest.menu_batch, loaded_at_menus)]:
        lake.append_batch(ingest.quarantined(recs, source), quarantine_table, loaded_at)
        batch = lake.write_work(make_batch(recs, loaded_at), run, f"{table}_database_batch")
        appended = batch.count()
        if not jdbc.count_rows(spark, url, table, ("uploaded_at", loaded_at), properties):
            jdbc.append_whole(batch, url, table, properties)
        after = jdbc.count_rows(spark, url, table, None, properties)
        rows.append((table, after - appended, appended, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


def load_history_from_database(spark: SparkSession, url: str,
                               properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The two history tables read from the database in parallel partitions."""
    from ..sources import jdbc
    return {name: jdbc.read_history(spark, url, name, properties=properties)
            for name in HISTORY_TABLES}


def write_parse_error_report(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write the history texts that fail their parse as table ``parse_errors``
    under ``out_root`` (replacing it) and return the stored report."""
    from ..operators import quality
    report = quality.staging_parse_errors(read_table(spark, data_dir, "staging_restaurants"),
                                          read_table(spark, data_dir, "staging_menu"))
    return Lake(spark, out_root).overwrite(report, "parse_errors")

