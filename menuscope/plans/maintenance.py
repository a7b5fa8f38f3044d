"""Jobs that keep the history in order: compaction, undoing a run, and appending changes only.

Compaction and undo write a new version of a history table and publish it in one
step, so a stop leaves the table as it was or finished, and batches that are
appended meanwhile stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.parsing import parse_load_time
from ..operators import changes, ingest
from ..schemas import MENU_ITEM_KEY, RESTAURANT_KEY, TABLE_SCHEMAS
from ..sources.lake import Lake, batch_of, bucket_of
from .refresh import HISTORY_TABLES, build_marts, crawl_run, extract_crawl


def counted_by_batch(rows: DataFrame, table: str) -> DataFrame:
    """Each different row of a history once, with its number of ``copies`` and the ``batch_id`` of its load time.

    One shuffle serves both the count and the batch folders: a load time's rows
    are dealt by their hash over at most as many tasks as a table has buckets.
    """
    columns = TABLE_SCHEMAS[table].names
    dealt = rows.select(*columns, bucket_of(*columns).alias("slice")).repartition("uploaded_at", "slice")
    return dealt.groupBy("slice", *columns).agg(F.count("*").alias("copies")).select(*columns, "copies", batch_of(table).alias("batch_id"))


def compact_table(lake: Lake, table: str) -> DataFrame:
    """Store each different row of a history table once; returns the rows with their number of ``copies``.

    Each load time gets a batch folder of its own. A table that already is like
    that stays as it is.
    """
    lake.move_late_batches(table)
    read, version = lake.batches(table), lake.version(table) + 1
    rows, schema = lake.history_rows(table, read), StructType([*TABLE_SCHEMAS[table].fields, StructField("copies", LongType())])
    path = lake.prepare_history(counted_by_batch(rows, table), table)
    kept = lake.batch_folders(path)
    if (rows.where(F.col("batch_id") != batch_of(table)).limit(1).count()
            or lake.rows_of_batches(path, kept, schema).where("copies > 1").limit(1).count()):
        lake.publish_history(path, table, version, read)
        path = lake.version_path(table, version)
    return lake.rows_of_batches(path, kept, schema).select(*schema.names)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Compact both history tables under ``root``.

    Returns, per table, the rows and batch folders kept and the copies removed.
    """
    lake, rows = Lake(spark, root), []
    for table in HISTORY_TABLES:
        kept, before, folders = compact_table(lake, table).agg(
            F.count("*"), F.coalesce(F.sum("copies"), F.lit(0)), F.count_distinct(batch_of(table))).first()
        rows.append((table, kept, folders, before - kept))
    return spark.createDataFrame(rows, "table_name string, rows_kept bigint, batch_folders_kept bigint, copies_removed bigint")


def remove_run(lake: Lake, table: str, loaded_at: str) -> int:
    """Take all rows of one load time out of a history table; returns how many there were.

    A batch folder that holds nothing else is set aside under ``_undone`` with one
    rename. Only if other runs share a folder with it, the table is written anew.
    """
    lake.move_late_batches(table)
    read = lake.batches(table)
    rows = lake.history_rows(table, read)
    belongs = F.coalesce(parse_load_time("uploaded_at") == F.lit(loaded_at).cast("timestamp_ntz"), F.lit(False))
    held = rows.groupBy("batch_id").agg(F.count_if(belongs).alias("run"), F.count("*").alias("all")).where("run > 0").collect()  # a row per batch
    if any(r["run"] < r["all"] for r in held):
        lake.replace_history(rows.where(~belongs), table, read)
    else:
        for r in held:
            lake.set_aside(table, f"batch_id={r['batch_id']}")
    return sum(r["run"] for r in held)


def latest_load_time(lake: Lake, table: str) -> str:
    latest = lake.read(table).agg(F.max(parse_load_time("uploaded_at")).cast("string")).first()[0]
    if latest is None:
        raise ValueError(f"{table} has no run to take back")
    return latest


def undo_run(spark: SparkSession, root: str, loaded_at_restaurants: str | None = None, loaded_at_menus: str | None = None) -> DataFrame:
    """Take one run back out of both history tables and rebuild the seven reports.

    By default that is the latest run of each table. Which one it is gets noted
    first: after a stop, the job finishes that run before it can take another.
    Returns rows_removed (NULL for reports) and row_count of each table.
    """
    lake = Lake(spark, root)
    notes = f"{lake.root}/_progress/undo"
    number = 0
    while lake.read_lines(f"{notes}/{number}.done"):
        number += 1
    times = lake.read_lines(f"{notes}/{number}.begun")
    if not times:
        times = [loaded_at_restaurants or latest_load_time(lake, "staging_restaurants"), loaded_at_menus or latest_load_time(lake, "staging_menu")]
        lake.write_lines(f"{notes}/{number}.begun", times)
    rows = []
    for table, loaded_at in zip(HISTORY_TABLES, times, strict=True):
        removed = remove_run(lake, table, loaded_at)
        rows.append((table, removed, lake.read(table).count()))
    rows += [(r["table_name"], None, r["row_count"]) for r in build_marts(spark, root).collect()]
    lake.write_lines(f"{notes}/{number}.done", times)
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, row_count bigint")


def ingest_changes_only(spark: SparkSession, root: str, pages_dir: str, loaded_at_restaurants: str, loaded_at_menus: str) -> DataFrame:
    """Append only those restaurants and menu items of a crawl that are new or differ from their latest version.

    Records that can't be stored are set aside as by a whole ingest. Returns the
    number of new, changed and unchanged keys and of appended rows per table. A
    restart with the same load times appends nothing twice and returns the same.
    """
    lake = Lake(spark, root)
    run = crawl_run(loaded_at_restaurants, loaded_at_menus) + "_changes"
    restaurants, menus = extract_crawl(lake, pages_dir, run)
    plan = [("staging_restaurants", "quarantine_restaurants", "restaurant", restaurants, ingest.restaurant_batch, loaded_at_restaurants, RESTAURANT_KEY),
            ("staging_menu", "quarantine_menu", "menu", menus, ingest.menu_batch, loaded_at_menus, MENU_ITEM_KEY)]
    rows = []
    for table, quarantine, source, records, make_batch, loaded_at, keys in plan:
        batch = make_batch(records, loaded_at)
        # Stored before the append, which changes what the history has.
        states = lake.stored_work(run, f"{table}_states") or lake.write_work(
            changes.compare_with_latest(batch, lake.read(table), keys), run, f"{table}_states")
        fresh = lake.write_work(changes.changed_rows(batch, states, keys), run, f"{table}_fresh")
        appended = fresh.count()
        if appended:
            lake.append_batch(fresh, table, loaded_at)
        lake.append_batch(ingest.quarantined(records, source), quarantine, loaded_at)
        counts = {r["state"]: r["count"] for r in states.groupBy("state").count().collect()}  # three rows at most
        rows.append((table, *(counts.get(s, 0) for s in ("new", "changed", "unchanged")), appended))
    return spark.createDataFrame(rows, "table_name string, new_keys bigint, changed_keys bigint, unchanged_keys bigint, rows_appended bigint")
