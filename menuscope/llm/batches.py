"""How much text Python workers get at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING, DEFAULT, SMALL = "spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20, "4m"


def small_batches(spark: SparkSession) -> None:
    """Let this session hand over a few megabytes at a time, unless it already has a size of its own.

    Ten thousand long texts at once would take tens of megabytes several times
    over, in the executor's buffers and in every worker, which both keep them.
    """
    if spark.conf.get(SETTING) in (str(DEFAULT), f"{DEFAULT}b"):
        spark.conf.set(SETTING, SMALL)
