"""Estimating what a menu item costs from its name, its description and other items' prices.

A linear model of the logarithm of the price, fitted with Spark ML. Its features
are hashed words of the item's texts, and two price levels: how dear the other
items of the restaurant are, and how dear the same dish is elsewhere. A level
never contains the item's own price, so the model learns how far to trust it,
and it shrinks to the overall mean where few prices are known.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .dishes import with_dish_name

ITEM = ["restaurant_id", "menu_item_name", "menu_item_desc"]
# Price levels by the columns whose items they average, with the number of
# average items that an unknown level counts as.
LEVELS = {"restaurant_level": ("restaurant_id", 3.0), "dish_level": ("dish_name", 20.0)}
WORD_FEATURES = 1 << 12
# Strength of the penalty, as a number of items: few items cannot teach much about single words.
PENALTY = 300.0


def held_out_for_checking() -> Column:
    """Priced items whose description has a length divisible by 3; their prices are never used."""
    by_length = F.coalesce(F.char_length("menu_item_desc") % 3 == 0, F.lit(False))
    return F.col("menu_item_price").isNotNull() & by_length


def with_price_levels(items: DataFrame) -> DataFrame:
    """Add the mean ``log_price`` of other items with the same restaurant, and the same dish, less the overall mean.

    Items without a ``log_price`` count in no mean. Levels are summed before the
    join, so an item is never paired with others, and a food hall's items can be
    split over tasks.
    """
    mean = F.lit(items.agg(F.avg("log_price")).first()[0])
    own, known = F.coalesce(F.col("log_price") - mean, F.lit(0.0)), F.col("log_price").isNotNull().cast("int")
    for level, (key, weight) in LEVELS.items():
        sums = cut_lineage(items.filter(F.col("log_price").isNotNull() & F.col(key).isNotNull())
                           .groupBy(key).agg(F.sum(own).alias("total"), F.count("*").alias("priced")))
        others = (F.col("total") - own) / (F.col("priced") - known + weight)
        items = items.join(sums, key, "left").withColumn(level, F.coalesce(others, F.lit(0.0))).drop("total", "priced")
    return items


def fit_price_model(train: DataFrame) -> PipelineModel:
    """A fitted model from ``words`` and the price levels to ``estimated_log_price``."""
    penalty = PENALTY / max(train.count(), 1)
    return Pipeline(stages=[
        RegexTokenizer(inputCol="words", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="word_features", numFeatures=WORD_FEATURES, binary=True),
        VectorAssembler(inputCols=[*LEVELS, "word_features"], outputCol="features"),
        LinearRegression(labelCol="log_price", predictionCol="estimated_log_price", solver="l-bfgs",
                         regParam=penalty, maxIter=50),
    ]).fit(train)


def estimate_missing_prices(menu: DataFrame, model_path: str) -> DataFrame:
    """Estimated prices of the current items without one, and of those held out for checking.

    The fitted model is saved to ``model_path``. Returns restaurant_id,
    menu_item_name, menu_item_desc, held_out and estimated_price, which is above
    0. Prices of 0 teach nothing. Without a single price to learn from, no model
    is saved and the estimates are NULL.
    """
    usable = ~held_out_for_checking() & (F.col("menu_item_price") > 0)
    words = F.concat_ws(" ", "menu_item_name", "menu_item_desc")
    items = cut_lineage(with_dish_name(menu).select(
        *ITEM, "dish_name", words.alias("words"), held_out_for_checking().alias("held_out"),
        F.col("menu_item_price").isNull().alias("unpriced"),
        F.when(usable, F.log(F.col("menu_item_price").cast("double"))).alias("log_price")))
    wanted = F.col("held_out") | F.col("unpriced")
    if items.filter("log_price is not null").isEmpty():
        return items.filter(wanted).select(*ITEM, "held_out", F.lit(None).cast("double").alias("estimated_price"))
    described = cut_lineage(with_price_levels(items))
    model = fit_price_model(described.filter("log_price is not null"))
    model.write().overwrite().save(model_path)
    return model.transform(described.filter(wanted)).select(
        *ITEM, "held_out", F.exp("estimated_log_price").alias("estimated_price"))
