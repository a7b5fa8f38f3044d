"""Keyed tables that a stream updates in place, a few buckets at a time.

A table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``. Each
micro-batch recomputes only the buckets its rows fall into and replaces those
partitions with dynamic partition overwrite, so work per micro-batch follows
the batch's keys rather than the table's size. New contents are first written
to the micro-batch's own work folder: replaying a micro-batch after a failure
reuses them, and the table is never read and overwritten by one job. When the
next micro-batch arrives, the one before is complete and its work is removed.

Rows are dealt to tasks once, by bucket; a large bucket is cut into slices of its
keys, since one restaurant can hold a large part of all items. The tables' files
are written as the rows were dealt.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import Lake

# A bucket with more rows than this, or than two average ones, is cut into slices.
SLICE_ROWS = 1_000_000


def read_if_exists(lake: Lake, name: str) -> DataFrame | None:
    """The table, or None before its first bucket is complete (a stopped first write leaves a bare folder)."""
    return lake.spark.read.parquet(lake.path(name)) if lake.matches(f"{lake.path(name)}/bucket=*") else None


def dealt(df: DataFrame, key: list[str], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``df`` with the ``slice`` of each key in its bucket; the rows of a slice are in one task."""
    held = dict(df.groupBy("bucket").count().collect())  # one row per bucket
    most = min(slice_rows, 2 * sum(held.values()) / max(len(held), 1))
    slices = F.lit([max(1, ceil(held.get(b, 0) / most)) for b in range(max(held) + 1)] if held else [1])
    return df.withColumn("slice", F.pmod(F.xxhash64(*key, F.lit("slice")), slices[F.col("bucket")])).repartition("bucket", "slice")


def touched_rows(lake: Lake, name: str, touched: DataFrame) -> DataFrame | None:
    """Stored rows of ``name`` in the touched buckets; no other files are read."""
    table = read_if_exists(lake, name)
    if table is None:
        return None
    numbers = [r.bucket for r in touched.select("bucket").distinct().collect()]  # one per bucket
    return table.filter(F.col("bucket").isin(numbers))


def replace_buckets(lake: Lake, df: DataFrame, name: str, run: str, epoch: int, made: list[tuple[str, str]]) -> DataFrame:
    """Replace the buckets present in ``df`` in table ``name``; others stay as they are.

    ``df`` has few buckets in each task (see ``dealt``), so that few files are
    written. Work that this call writes is added to ``made``. Returns the stored
    rows of the replaced buckets.
    """
    work = (run, f"{name}_e{epoch}")
    if lake.stored_work(*work) is None:
        made.append(work)
    staged = lake.write_work(df, *work)
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(lake.path(name)))
    return staged


def remove_finished_work(lake: Lake, made: list[tuple[str, str]]) -> None:
    """Remove the work of earlier micro-batches that this process wrote itself."""
    while made:
        lake.remove_work(*made.pop())
