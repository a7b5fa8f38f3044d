"""Current tables kept up to date while the history arrives as a stream.

State is each key's two newest distinct versions, the only ones that can
ever matter for the current row and its previous version. Both are in one row,
so a key's text is stored and shuffled once per micro-batch. Merging a batch into
that state is idempotent and order-independent (the top two of a set of
versions), so late batches take their place in version order, repeated batches
change nothing, and a replayed micro-batch gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import exact_mean
from ..operators.cleaning import typed_menu_with_text, typed_restaurants_with_text
from ..operators.versions import menu_order, menu_row, restaurant_order, restaurant_row, two_newest
from ..schemas import MENU_ITEM_KEY, RESTAURANT_KEY, STAGING_MENU, STAGING_RESTAURANTS
from ..sources.lake import Lake
from ..sources.lake import bucket_of
from .state import dealt, remove_finished_work, replace_buckets, touched_rows

RESTAURANT_STATE = "stream_restaurant_versions"
RESTAURANT_RESULT = "stream_restaurants_current"
MENU_STATE = "stream_menu_versions"
MENU_RESULT = "stream_menu_current"
PRICE_RESULT = "stream_price_by_restaurant"


def merged_versions(new: DataFrame, old: DataFrame | None, key: list[str], order) -> DataFrame:
    """Each key's newest and second newest version as ``versions``, from typed rows and the state before."""
    values = [c for c in new.columns if c not in (*key, "bucket")]
    rows = new.select("bucket", *key, F.array(F.struct(*values)).alias("versions"))
    if old is not None:
        rows = rows.unionByName(old.select(*rows.columns))
    within = ["bucket", "slice", *key]
    top = two_newest(dealt(rows, key).select(*within, F.inline("versions")), within, order)
    before = F.lead(F.struct(*values)).over(Window.partitionBy(*within).orderBy("_rank"))
    return (top.select("*", before.alias("_before")).filter(F.col("_rank") == 1)
            .select("bucket", *key, F.array_compact(F.array(F.struct(*values), "_before")).alias("versions")))


def _merge(lake: Lake, new: DataFrame, state_name: str, key: list[str], order,
           run: str, epoch: int, made: list[tuple[str, str]]) -> DataFrame:
    """Merge typed rows into the state; returns the touched buckets' newest versions, each with the one ``before`` it."""
    old = touched_rows(lake, state_name, new)
    state = replace_buckets(lake, merged_versions(new, old, key, order), state_name, run, epoch, made)
    return state.select("bucket", *key, F.col("versions")[0].alias("newest"), F.get("versions", F.lit(1)).alias("before")) \
        .select("bucket", *key, "newest.*", "before")


def restaurants_batch_handler(root: str, run: str):
    made: list[tuple[str, str]] = []

    def handle(batch: DataFrame, epoch: int) -> None:
        lake = Lake(batch.sparkSession, root)
        remove_finished_work(lake, made)
        new = typed_restaurants_with_text(batch).withColumn("bucket", bucket_of("restaurant_id"))
        newest = _merge(lake, new, RESTAURANT_STATE, RESTAURANT_KEY, restaurant_order(), run, epoch, made)
        current = newest.select("bucket", *restaurant_row(F.col("before.rating"), F.col("before.reviews")))
        replace_buckets(lake, current, RESTAURANT_RESULT, run, epoch, made)
    return handle


def menu_batch_handler(root: str, run: str):
    """Menu versions are bucketed by restaurant, so a restaurant's items share a
    bucket and its mean price is recomputed from the buckets just replaced."""
    made: list[tuple[str, str]] = []

    def handle(batch: DataFrame, epoch: int) -> None:
        lake = Lake(batch.sparkSession, root)
        remove_finished_work(lake, made)
        new = typed_menu_with_text(batch).withColumn("bucket", bucket_of("restaurant_id"))
        newest = _merge(lake, new, MENU_STATE, MENU_ITEM_KEY, menu_order(), run, epoch, made)
        current = newest.select("bucket", *menu_row(F.col("before.menu_item_price"), F.col("before.uploaded_at_text")))
        stored = replace_buckets(lake, current, MENU_RESULT, run, epoch, made)
        prices = (stored.filter(F.col("menu_item_price").isNotNull())
                  .groupBy("bucket", "restaurant_id")
                  .agg(exact_mean("menu_item_price", 2).cast("decimal(18,2)").alias("average_price"),
                       F.count("*").alias("number_of_menu_items")))
        # One marker row per touched bucket, so a bucket whose restaurants all
        # lost their prices is still replaced (by an empty one).
        markers = stored.select("bucket").distinct().select(
            "bucket", F.lit(None).cast("string").alias("restaurant_id"),
            F.lit(None).cast("decimal(18,2)").alias("average_price"),
            F.lit(None).cast("bigint").alias("number_of_menu_items"))
        replace_buckets(lake, prices.unionByName(markers).repartition("bucket"), PRICE_RESULT, run, epoch, made)
    return handle


def _start(spark: SparkSession, source_dir: str, schema, handler, checkpoint: str,
           files_per_trigger: int, processing_time: str | None) -> StreamingQuery:
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def start_restaurants_current(spark: SparkSession, root: str, source_dir: str,
                              files_per_trigger: int = 1,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``stream_restaurants_current`` under ``root`` up to date from
    the history files arriving in ``source_dir``. With ``processing_time`` (e.g.
    '1 minute') the query runs until stopped; without it, it processes what is
    there and ends. The checkpoint lives under ``root``."""
    return _start(spark, source_dir, STAGING_RESTAURANTS, restaurants_batch_handler(root, "stream_r"),
                  f"{root}/_checkpoints/restaurants_current", files_per_trigger, processing_time)


def start_menu_current(spark: SparkSession, root: str, source_dir: str,
                       files_per_trigger: int = 1,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``stream_menu_current`` and ``stream_price_by_restaurant`` up to date."""
    return _start(spark, source_dir, STAGING_MENU, menu_batch_handler(root, "stream_m"),
                  f"{root}/_checkpoints/menu_current", files_per_trigger, processing_time)


def restaurants_current_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(Lake(spark, root).path(RESTAURANT_RESULT)).drop("bucket")


def menu_current_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(Lake(spark, root).path(MENU_RESULT)).drop("bucket")


def price_by_restaurant_table(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(Lake(spark, root).path(PRICE_RESULT))
            .filter(F.col("restaurant_id").isNotNull()).drop("bucket"))


def run_restaurants_current(spark: SparkSession, root: str, source_dir: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Process every history file under ``source_dir`` not yet seen, then return
    the current-restaurant table."""
    start_restaurants_current(spark, root, source_dir, files_per_trigger).awaitTermination()
    return restaurants_current_table(spark, root)


def run_menu_current(spark: SparkSession, root: str, source_dir: str,
                     files_per_trigger: int = 1) -> tuple[DataFrame, DataFrame]:
    """Process every new menu history file; return (menu_current, price_by_restaurant)."""
    start_menu_current(spark, root, source_dir, files_per_trigger).awaitTermination()
    return menu_current_table(spark, root), price_by_restaurant_table(spark, root)
