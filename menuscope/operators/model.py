"""Telling a restaurant's cuisine from its menu with Spark ML.

Each restaurant with named items is one example, labelled with its cuisine.
Its features are word counts over its distinct normalised dish names (a word
shared by several names counts each time), hashed into a fixed number of
features. Counting happens per (restaurant, feature) in a hash aggregate, so
even a food hall with a huge menu yields one bounded sparse vector, and no
restaurant's dish names are ever gathered in one place. A multinomial naive
Bayes model (one aggregation pass over the examples) is trained on the
examples not held out and predicts the held-out ones; training reads no
held-out label.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import normalize_name

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def held_out(restaurant_id: Column) -> Column:
    """Examples held out for evaluation: ids ending in 0 or 1."""
    return restaurant_id.rlike("[01]$")


def menu_examples(overview: DataFrame, features: int = 1 << 16) -> DataFrame:
    """One row per restaurant with named items: restaurant_id, restaurant_cuisine
    and ``features``, the hashed word counts of its distinct dish names."""
    names = (overview.filter(F.col("menu_item_name").isNotNull())
             .select("restaurant_id", "restaurant_cuisine",
                     normalize_name("menu_item_name").alias("dish_name")).distinct())
    words = (names.select("restaurant_id", "restaurant_cuisine",
                          F.explode(F.split("dish_name", WORD_SPLIT)).alias("word")))
    # A menu without any letter or digit stays an example, one without words.
    index = F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(features)).cast("int")).alias("i")
    counts = (words.select("restaurant_id", "restaurant_cuisine", index)
              .groupBy("restaurant_id", "restaurant_cuisine", "i")
              .agg(F.count("*").cast("double").alias("c")))
    # At most ``features`` terms per restaurant, however long its menu.
    terms = counts.groupBy("restaurant_id", "restaurant_cuisine").agg(
        F.sort_array(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", "c")))).alias("terms"))

    def to_vector(ts):
        return SparseVector(features, [t["i"] for t in ts], [t["c"] for t in ts])

    vector = F.udf(to_vector, VectorUDT())
    return terms.select("restaurant_id", "restaurant_cuisine", vector("terms").alias("features"))


def fit_cuisine_model(train: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """A fitted model from ``features`` to ``predicted_cuisine``."""
    indexer = StringIndexer(inputCol="restaurant_cuisine", outputCol="label",
                            handleInvalid="skip").fit(train)
    bayes = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(indexer.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_cuisine",
                             labels=indexer.labelsArray[0])
    return PipelineModel(stages=[bayes, to_label])


def cuisine_from_menu_model(overview: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on the examples not held out, save the model, predict the held-out ones."""
    examples = menu_examples(overview)
    train = examples.filter(~held_out(F.col("restaurant_id")))
    test = examples.filter(held_out(F.col("restaurant_id"))).drop("restaurant_cuisine")
    fitted = fit_cuisine_model(train)
    if model_path:
        fitted.write().overwrite().save(model_path)
    return fitted.transform(test).select("restaurant_id", "predicted_cuisine")
