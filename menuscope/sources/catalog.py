"""The history tables as catalog tables, for SQL users.

Declares ``staging_restaurants`` and ``staging_menu`` over a project root's
history folders, with every text column limited to 255 characters except the
menu description, so an insert through the catalog of an over-long value is
rejected by Spark itself (the ingest jobs set such records aside before
writing). Each batch folder is a ``batch_id`` partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..schemas import MENU_TEXT_COLUMNS, RESTAURANT_TEXT_COLUMNS
from .lake import Lake

UNLIMITED = {"menu_item_desc"}


def history_ddl(table: str, columns: list[str], location: str) -> str:
    cols = ", ".join(f"{c} {'STRING' if c in UNLIMITED else 'VARCHAR(255)'}" for c in columns)
    return (f"CREATE TABLE IF NOT EXISTS {table} ({cols}, batch_id STRING) USING parquet "
            f"PARTITIONED BY (batch_id) LOCATION '{location}'")


def register_history_tables(spark: SparkSession, root: str) -> list[str]:
    """Declare both history tables over ``root`` and load their batch partitions."""
    names = []
    for table, columns in [("staging_restaurants", RESTAURANT_TEXT_COLUMNS),
                           ("staging_menu", MENU_TEXT_COLUMNS)]:
        spark.sql(history_ddl(table, columns, Lake(spark, root).path(table)))
        refresh_partitions(spark, table)
        names.append(table)
    return names


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make batches appended since the last call visible through the catalog."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
