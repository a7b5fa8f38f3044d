"""Data-driven price bands: optimal one-dimensional k-means per cuisine.

Prices are first counted per (cuisine, price), so each cuisine's group holds
one row per distinct price (bounded by the price grid, not by the number of
items). Each group is then split exactly by dynamic programming over the
sorted distinct prices (least within-band sum of squared deviations), in a
pandas function Spark applies per cuisine.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shipped to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_SCHEMA = ("restaurant_cuisine string, band bigint, low_price decimal(18,4), "
               "high_price decimal(18,4), items bigint, mean_price double")


def optimal_bands(prices: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Index ranges [start, end] of the ``k`` contiguous bands of sorted distinct
    ``prices`` (with multiplicities ``weights``) minimising squared deviation."""
    m = len(prices)
    k = min(k, m)
    x = prices - np.average(prices, weights=weights)  # centred for precision
    w = np.concatenate([[0.0], np.cumsum(weights)])
    s1 = np.concatenate([[0.0], np.cumsum(weights * x)])
    s2 = np.concatenate([[0.0], np.cumsum(weights * x * x)])

    def cost(i: np.ndarray, j: int) -> np.ndarray:  # band covering i..j (inclusive)
        cw = w[j + 1] - w[i]
        c1 = s1[j + 1] - s1[i]
        return (s2[j + 1] - s2[i]) - c1 * c1 / cw

    best = np.full((k, m), np.inf)
    start = np.zeros((k, m), dtype=np.int64)
    best[0] = [cost(np.array([0]), j)[0] for j in range(m)]
    for t in range(1, k):
        for j in range(t, m):
            i = np.arange(t, j + 1)
            total = best[t - 1][i - 1] + cost(i, j)
            pick = int(np.argmin(total))
            best[t][j], start[t][j] = total[pick], i[pick]
    bands, j = [], m - 1
    for t in range(k - 1, -1, -1):
        i = int(start[t][j]) if t > 0 else 0
        bands.append((i, j))
        j = i - 1
    return bands[::-1]


def _bands_of_cuisine(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    pdf = pdf.sort_values("menu_item_price")
    exact = list(pdf["menu_item_price"])
    counts = pdf["items"].to_numpy(dtype=np.int64)
    ranges = optimal_bands(np.array([float(p) for p in exact]), counts.astype(float), k)
    rows = []
    for band, (i, j) in enumerate(ranges, start=1):
        n = int(counts[i:j + 1].sum())
        total = sum(exact[t] * int(counts[t]) for t in range(i, j + 1))
        rows.append((pdf["restaurant_cuisine"].iloc[0], band, exact[i], exact[j], n,
                     float(total / n)))
    return pd.DataFrame(rows, columns=["restaurant_cuisine", "band", "low_price", "high_price",
                                       "items", "mean_price"])


def price_band_clusters(overview: DataFrame, k: int = 4) -> DataFrame:
    """Per cuisine, the ``k`` contiguous price bands with least squared deviation."""
    counted = (overview.filter(F.col("menu_item_price").isNotNull())
               .groupBy("restaurant_cuisine", "menu_item_price")
               .agg(F.count("*").alias("items")))
    return counted.groupBy("restaurant_cuisine").applyInPandas(
        lambda pdf: _bands_of_cuisine(pdf, k), BAND_SCHEMA)
