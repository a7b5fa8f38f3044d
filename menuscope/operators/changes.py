"""Telling new and changed entities of a batch from those the history already has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_load_time


def _rows_by(df: DataFrame, keys: list[Column], values: list[str]) -> DataFrame:
    """The set of different rows of each key, as a sorted array ``rows``."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct(*values))).alias("rows"))


def compare_with_latest(batch: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of ``batch``: the key and its ``state``.

    A key is ``new`` if the history lacks it, ``unchanged`` if the history's rows
    of its latest load time are the same set of rows, else ``changed``. Texts are
    compared exactly, without the load time; NULL equals NULL. A load time that
    doesn't parse counts as the oldest. Only the rows of one key and load time
    meet in one group.
    """
    values = [c for c in batch.columns if c not in (*keys, "uploaded_at")] or keys[-1:]
    now = _rows_by(batch, [F.col(k) for k in keys], values)
    runs = _rows_by(history, [*(F.col(k) for k in keys), parse_load_time("uploaded_at").alias("loaded")], values)
    latest = runs.groupBy(*keys).agg(F.max(F.struct("loaded", "rows")).alias("latest"))
    past = latest.select(*(F.col(k).alias(f"past_{k}") for k in keys), F.col("latest.rows").alias("past_rows"))
    same_key = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"past_{k}")) for k in keys))
    state = F.when(F.col("past_rows").isNull(), "new").when(F.col("rows").eqNullSafe(F.col("past_rows")), "unchanged").otherwise("changed")
    return now.join(past, same_key, "left").select(*keys, state.alias("state"))


def changed_rows(batch: DataFrame, states: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the batch whose key isn't ``unchanged``."""
    moved = states.where("state <> 'unchanged'").select(*(F.col(k).alias(f"moved_{k}") for k in keys))
    same_key = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"moved_{k}")) for k in keys))
    return batch.join(moved, same_key, "left_semi")
