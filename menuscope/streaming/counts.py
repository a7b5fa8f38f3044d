"""Running distinct counts per menu load time over a stream of history rows.

Deduplication uses Structured Streaming's own keyed state (no watermark,
because a batch may arrive arbitrarily late and must still count in full);
the state holds one entry per distinct row or (load time, restaurant) and
lives in the checkpoint, so a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_load_time
from ..schemas import MENU_TEXT_COLUMNS, STAGING_MENU
from ..sources.lake import Lake

ROWS_RESULT = "stream_menu_distinct_rows"
RESTAURANTS_RESULT = "stream_menu_run_restaurants"


def _overwrite_each(root: str, name: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        # Complete mode: the batch is the whole (per load time) result.
        batch.write.mode("overwrite").parquet(Lake(batch.sparkSession, root).path(name))
    return handle


def start_menu_run_counts(spark: SparkSession, root: str, source_dir: str,
                          files_per_trigger: int = 1,
                          processing_time: str | None = None) -> list:
    """Start the two counting queries over menu history files in ``source_dir``;
    returns the streaming queries."""
    rows = (spark.readStream.schema(STAGING_MENU).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir).where(parse_load_time("uploaded_at").isNotNull()))
    distinct_rows = (rows.dropDuplicates(MENU_TEXT_COLUMNS)
                     .groupBy(parse_load_time("uploaded_at").alias("uploaded_at"))
                     .agg(F.count("*").alias("distinct_rows")))
    restaurants = (rows.select(parse_load_time("uploaded_at").alias("uploaded_at"), "restaurant_id")
                   .dropDuplicates()
                   .groupBy("uploaded_at").agg(F.count("*").alias("restaurants")))
    queries = []
    for df, name, checkpoint in [(distinct_rows, ROWS_RESULT, "menu_distinct_rows"),
                                 (restaurants, RESTAURANTS_RESULT, "menu_run_restaurants")]:
        writer = (df.writeStream.outputMode("complete").foreachBatch(_overwrite_each(root, name))
                  .option("checkpointLocation", f"{root}/_checkpoints/{checkpoint}"))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        queries.append(writer.start())
    return queries


def menu_run_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows and restaurants per load time, as far as the stream has read."""
    lake = Lake(spark, root)
    a = spark.read.parquet(lake.path(ROWS_RESULT))
    b = spark.read.parquet(lake.path(RESTAURANTS_RESULT))
    return (a.join(b, a["uploaded_at"].eqNullSafe(b["uploaded_at"]), "full")
            .select(F.coalesce(a["uploaded_at"], b["uploaded_at"]).alias("uploaded_at"),
                    F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                    F.coalesce("restaurants", F.lit(0)).alias("restaurants")))


def run_menu_run_counts(spark: SparkSession, root: str, source_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Process every new menu history file; return distinct rows and restaurants per load time."""
    for q in start_menu_run_counts(spark, root, source_dir, files_per_trigger):
        q.awaitTermination()
    return menu_run_counts_table(spark, root)
