"""History tables declared in the catalog enforce the 255-character limit."""

import pytest

from menuscope.sources.catalog import refresh_partitions, register_history_tables
from menuscope.sources.lake import Lake
from menuscope.sources.tables import read_table

from .conftest import data_dir


def test_catalog_tables_over_the_history(spark, scratch):
    lake = Lake(spark, scratch + "/lake")
    for t in ["staging_restaurants", "staging_menu"]:
        lake.append_batch(read_table(spark, data_dir("sf0.001"), t), t, "base")
    spark.sql("DROP TABLE IF EXISTS staging_restaurants")
    spark.sql("DROP TABLE IF EXISTS staging_menu")
    register_history_tables(spark, lake.root)
    assert spark.table("staging_menu").count() == lake.read("staging_menu").count()
    long_name = "x" * 256
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO staging_restaurants PARTITION (batch_id='t') "
                  f"SELECT '{long_name}', 'n', 'a', 'c', NULL, NULL, 't'")
    # The description has no limit.
    spark.sql(f"INSERT INTO staging_menu PARTITION (batch_id='t') "
              f"SELECT 'r', 'dish', '{long_name}', NULL, '2024-01-01 08:00:00'")
    refresh_partitions(spark, "staging_menu")
    assert spark.table("staging_menu").filter("batch_id = 't'").count() == 1
    spark.sql("DROP TABLE staging_restaurants")
    spark.sql("DROP TABLE staging_menu")
