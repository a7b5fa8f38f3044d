"""Data checks and compaction of the history tables.

Each check is one scan and one aggregation: column profiles are computed
with conditional counts in a single pass and then unpivoted, never with one
job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (parse_load_time, parse_price, parse_rating,
                                 parse_reviews)
from ..schemas import MAX_TEXT_LENGTH, MENU_TEXT_COLUMNS, RESTAURANT_TEXT_COLUMNS

# Columns whose text is parsed when the history is typed, with their parser.
PARSED_COLUMNS = {
    "staging_restaurants": {"rating": parse_rating, "reviews": parse_reviews,
                            "uploaded_at": parse_load_time},
    "staging_menu": {"menu_item_price": parse_price, "uploaded_at": parse_load_time},
}
TEXT_COLUMNS = {"staging_restaurants": RESTAURANT_TEXT_COLUMNS, "staging_menu": MENU_TEXT_COLUMNS}
PADDING_PATTERN = r"^[ \t\r\n]|[ \t\r\n]$"


def _fails(parser, c: str) -> Column:
    return F.col(c).isNotNull() & parser(c).isNull()


def _parse_failures(df: DataFrame, table: str) -> DataFrame:
    parsers = PARSED_COLUMNS[table]
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 _fails(p, c).alias("failed"))
        for c, p in parsers.items()])).alias("cell")
    return (df.select(cells).select("cell.*").filter("failed")
            .groupBy("column_name", "raw_value").agg(F.count("*").alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "occurrences"))


def staging_parse_errors(staging_restaurants: DataFrame, staging_menu: DataFrame) -> DataFrame:
    """Every distinct non-NULL history text that its parser rejects, with its row count."""
    return (_parse_failures(staging_restaurants, "staging_restaurants")
            .unionByName(_parse_failures(staging_menu, "staging_menu")))


def _profile(df: DataFrame, table: str) -> DataFrame:
    parsers = PARSED_COLUMNS[table]
    aggs, rows = [F.count("*").alias("row_count")], []
    for i, c in enumerate(TEXT_COLUMNS[table]):
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"n{i}"),
                 F.count_if(v == "").alias(f"e{i}"),
                 F.count_if((v != "") & v.rlike(PADDING_PATTERN)).alias(f"p{i}"),
                 F.count_if(F.char_length(v) > MAX_TEXT_LENGTH).alias(f"o{i}"),
                 (F.count_if(_fails(parsers[c], c)) if c in parsers
                  else F.lit(None).cast("bigint")).alias(f"u{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             *[F.col(f"{k}{i}").alias(name) for k, name in
                               [("n", "null_count"), ("e", "empty_count"), ("p", "padded_count"),
                                ("o", "over_255_count"), ("u", "unparsed_count")]]))
    profile = df.agg(*aggs)
    return profile.select(F.lit(table).alias("table_name"), "row_count",
                          F.explode(F.array(*rows)).alias("c")).select(
        "table_name", "c.column_name", "row_count", "c.null_count", "c.empty_count",
        "c.padded_count", "c.over_255_count", "c.unparsed_count")


def data_quality_report(staging_restaurants: DataFrame, staging_menu: DataFrame) -> DataFrame:
    """Per history column: rows, NULLs, empty, padded, over-long and unparseable values."""
    return (_profile(staging_restaurants, "staging_restaurants")
            .unionByName(_profile(staging_menu, "staging_menu")))


def orphan_menu_items(staging_menu: DataFrame, staging_restaurants: DataFrame,
                      menu_current: DataFrame) -> DataFrame:
    """Restaurant ids with menu rows but no restaurant row anywhere in the history."""
    seen = (staging_menu.select("restaurant_id", parse_load_time("uploaded_at").alias("t"))
            .groupBy("restaurant_id")
            .agg(F.min("t").alias("first_seen"), F.max("t").alias("last_seen")))
    known = staging_restaurants.select("restaurant_id").distinct()
    orphans = seen.join(known, "restaurant_id", "left_anti")
    items = menu_current.groupBy("restaurant_id").agg(F.count("*").alias("current_items"))
    return orphans.join(items, "restaurant_id", "left").select(
        "restaurant_id", F.coalesce("current_items", F.lit(0)).alias("current_items"),
        "first_seen", "last_seen")


def restaurants_without_menu(restaurants_current: DataFrame, staging_menu: DataFrame) -> DataFrame:
    """Current restaurants for which no menu row was ever loaded."""
    with_menu = staging_menu.select("restaurant_id").distinct()
    return restaurants_current.join(with_menu, "restaurant_id", "left_anti").select(
        "restaurant_id", "restaurant_name", "restaurant_cuisine", "uploaded_at")


def dedupe_history(staging: DataFrame) -> DataFrame:
    """Each distinct history row once, unchanged, with its number of copies.

    Rows compare exactly, NULL equal to NULL. Copies collapse in each map task
    before the shuffle, so a batch appended many times costs little.
    """
    return staging.groupBy(*staging.columns).agg(F.count("*").alias("copies"))
