"""Upserting a new batch into the current tables without reading the history.

A batch loaded later than everything in the history only competes with each
key's current row: the batch's newest distinct row becomes current, and its
previous version is either the batch's second row (the same dish listed twice)
or the row that was current before. Keys absent from the batch keep their row
as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MENU_ITEM_KEY, RESTAURANT_KEY
from .cleaning import typed_menu_with_text, typed_restaurants_with_text
from .versions import current_menu_from_typed, current_restaurants_from_typed



def _older_last():
    return [F.col("_older").asc()]


def merge_restaurants_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """``current`` (as restaurants_current made it) updated with text ``batch``."""
    new = typed_restaurants_with_text(batch).withColumn("_older", F.lit(0))
    keys = new.select(*RESTAURANT_KEY).distinct()
    former = current.join(keys, RESTAURANT_KEY, "left_semi").select(
        *RESTAURANT_KEY, "restaurant_name", "restaurant_area", "restaurant_cuisine",
        "rating", "reviews", "uploaded_at",
        *[F.lit(None).cast("string").alias(c) for c in
          ("rating_text", "reviews_text", "uploaded_at_text")],
        F.lit(1).alias("_older"))
    updated = current_restaurants_from_typed(new.unionByName(former), first=_older_last())
    kept = current.join(keys, RESTAURANT_KEY, "left_anti")
    return kept.select(*updated.columns).unionByName(updated)


def merge_menu_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """``current`` (menu_current kept with ``uploaded_at_text``) updated with ``batch``.

    The result keeps ``uploaded_at_text`` so that it can be merged again.
    """
    new = typed_menu_with_text(batch).withColumn("_older", F.lit(0))
    keys = new.select(*MENU_ITEM_KEY).distinct()
    # NULL descriptions are one item: match keys NULL-safely.
    cond = [current[k].eqNullSafe(keys[k]) for k in MENU_ITEM_KEY]
    former = current.join(keys, cond, "left_semi").select(
        *MENU_ITEM_KEY, "menu_item_price", "uploaded_at",
        F.lit(None).cast("string").alias("price_text"), "uploaded_at_text",
        F.lit(1).alias("_older"))
    updated = current_menu_from_typed(new.unionByName(former), first=_older_last(),
                                      keep_load_text=True)
    kept = current.join(keys, cond, "left_anti")
    return kept.select(*updated.columns).unionByName(updated)
